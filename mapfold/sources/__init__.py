"""Sources and sinks: Parquet and text files, versioned merge tables, JDBC databases."""
