"""Sources and sinks: Parquet staging tables, CSV, JSON Lines, JDBC and load modes."""
