"""Sources and sinks: Parquet tables, coordinate text, cell documents, random matrices."""
