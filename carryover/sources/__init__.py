"""Sources and sinks: declared schemas, Parquet extracts and JDBC databases."""
