"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F

from panelkit.sources.catalog import path_exists
from panelkit.sources.sinks import replace_partitions

# Hash buckets a state table is split into; a batch rewrites only the
# buckets its rows fall into.
STATE_BUCKETS = 64


def bucket_of(*cols: str, buckets: int = STATE_BUCKETS) -> Column:
    return F.pmod(F.xxhash64(*cols), F.lit(buckets)).cast("int")


def touched(df: DataFrame, col: str) -> list:
    """Distinct values of a bucket or partition column (at most the bucket count)."""
    return [r[0] for r in df.select(col).distinct().collect()]


def read_partitions(spark: SparkSession, path: str, col: str, values: list, schema) -> DataFrame:
    """Rows of the given partitions of a partitioned table (empty when absent)."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(schema).parquet(path)
    return df.where(F.col(col).isin(values))


def upsert_partitions(spark: SparkSession, path: str, col: str, rows: DataFrame) -> None:
    """Replace the partitions of ``path`` present in ``rows`` with ``rows``."""
    replace_partitions(rows, path, col, exists=path_exists(spark, path))


def run_stream(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    name: str,
) -> StreamingQuery:
    """Process everything landed so far, then stop (``availableNow``); returns the finished query."""
    query = (
        stream.writeStream.queryName(name)
        .foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query
