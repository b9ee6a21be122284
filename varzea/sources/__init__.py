"""Sources and sinks: landed Parquet tables, delimited and fixed-width text,
ZIP members, JSON-lines records and the stored-extract layout."""
