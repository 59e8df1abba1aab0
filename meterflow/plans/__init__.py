"""Multi-step jobs that read and write the store: the consumption entry
point, feed imports, full and incremental rebuilds, and device pulls."""
