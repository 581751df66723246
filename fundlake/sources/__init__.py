"""Sources and sinks: directories, ZIP archives, delimited text, Parquet tables and databases."""
