"""Sources and sinks: Parquet folders, JDBC databases and CSV extracts."""
