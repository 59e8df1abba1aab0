"""meterflow: energy-meter analytics on Spark DataFrames.

The package turns meter readings, contracts, consumers and areas into
per-contract rollups (hour, day, month, year), city means, dashboard
indicators and report-ready series, and ingests raw CSV feeds and device
messages into a Parquet store. Everything runs as Spark DataFrame plans.

Layout:

* ``functions``  column expressions (id hash, text parsing, calendar stamps)
* ``sources``    readers for the document tables and raw feeds, and the store sinks
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      multi-step jobs that read and write the store
* ``streaming``  Structured Streaming ingestion of device messages
* ``jobs``       one callable per named query, taking ``(spark, root)``
"""

__version__ = "0.1.0"
