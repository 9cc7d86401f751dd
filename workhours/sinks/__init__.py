"""Sinks: Parquet writes, timestamped snapshots and catalog tables with a safe swap."""
