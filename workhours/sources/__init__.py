"""Sources: landed Parquet tables, CSV exports and lookups, JSON documents and raw files."""
