"""Readers and writers: explicit schemas, landed files, Parquet/CSV/JSON sinks."""
