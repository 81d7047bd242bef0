"""Sources and sinks: Parquet tables, uploaded CSV lines, CSV/JSON writers."""
