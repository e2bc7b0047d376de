"""Structured Streaming jobs: file streams with ``foreachBatch`` upserts.

Each job reads a table folder as a file stream, keeps its progress in a
checkpoint location and its state in partitioned Parquet tables under its
job folder.  A batch only rewrites the partitions (hash buckets or years)
it touches, and every batch is a deterministic function of the rows
absorbed so far, so retrying a batch rewrites the same files.
"""
