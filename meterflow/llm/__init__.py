"""Operators and queries that prepare text, page and vector tables for model training.

Each module holds one operator with its own parameters, and the named query
that applies it to a whole table.
"""
