"""Output sinks: keyed JDBC and Parquet tables, catalog tables and per-batch folders."""
