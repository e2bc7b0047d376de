"""Streaming favourites: per-pair state and per-company counts from the event stream.

Events are read in arrival order.  Rows without a company are dropped and
redelivered events are dropped by ``event_id`` in the stream itself: Spark
keeps the seen ids in the query's state store under the checkpoint, so each
batch looks up only its own ids (never the whole id history) and a resumed
or retried batch sees exactly the ids it saw before.  For long-running
streams over many events, use the RocksDB state store provider
(``spark.sql.streaming.stateStore.providerClass``) so the ids live on disk
rather than in executor memory.

Each batch then:

1. reduces the batch to each pair's deciding event (greatest event time,
   then event id) and merges it with the stored state of the touched
   buckets; a late event therefore still decides its pair when its event
   time is the greatest;
2. rewrites the touched buckets of the state, the current favourites and
   the per-company partial counts, all recomputed from the merged state, so
   a retried batch rewrites identical files and nothing is counted twice.

State is bucketed by the ``(user, company)`` pair, so a company starred by
a large share of users is spread over every bucket instead of making one
bucket hot.  Each bucket stores partial counts per company; the counts
table is their sum, a small aggregate over at most one row per company and
bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from panelkit.operators.favourites import deciding_events
from panelkit.sources.catalog import path_exists, read_table_stream
from panelkit.sources.workspace import ensure_checkpoint_dir, stream_dir
from panelkit.streaming.common import bucket_of, read_partitions, run_stream, touched, upsert_partitions

STATE = StructType([
    StructField("user_id", LongType()), StructField("code", StringType()),
    StructField("event_time", TimestampType()), StructField("event_id", LongType()),
    StructField("action", StringType()), StructField("bucket", IntegerType()),
])
FAVS = StructType([StructField("user_id", LongType()), StructField("code", StringType()),
                   StructField("since", TimestampType()), StructField("bucket", IntegerType())])
COUNTS = StructType([StructField("code", StringType()), StructField("users", LongType()),
                     StructField("bucket", IntegerType())])


class FavouriteState:
    """Folders of one favourites stream: checkpoint (with the seen ids), state and outputs."""

    def __init__(self, base: str):
        self.base = base.rstrip("/")
        self.checkpoint = self.base + "/checkpoint"
        self.state = self.base + "/pair_state"
        self.favourites = self.base + "/favourites"
        self.counts = self.base + "/counts"

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # The batch is materialised once: it is read twice below, and its plan
        # holds the stream's id dedupe.
        ensure_checkpoint_dir(spark)
        fresh = batch.checkpoint(eager=True)
        latest = deciding_events(fresh).withColumn("bucket", bucket_of("user_id", "code"))
        buckets = touched(latest, "bucket")
        if not buckets:
            return
        old = read_partitions(spark, self.state, "bucket", buckets, STATE)
        merged = (
            old.unionByName(latest.select(*STATE.fieldNames()))
            .groupBy("user_id", "code", "bucket")
            .agg(F.max(F.struct("event_time", "event_id", "action")).alias("s"))
            .select("user_id", "code", "s.event_time", "s.event_id", "s.action", "bucket")
        )
        upsert_partitions(spark, self.state, "bucket", merged)

        state = read_partitions(spark, self.state, "bucket", buckets, STATE)
        favs = state.where(F.col("action") == "add").select(
            "user_id", "code", F.col("event_time").alias("since"), "bucket"
        )
        upsert_partitions(spark, self.favourites, "bucket", _with_empty_buckets(spark, favs, buckets, FAVS))
        counts = favs.groupBy("code", "bucket").agg(F.count(F.lit(1)).alias("users"))
        upsert_partitions(spark, self.counts, "bucket", _with_empty_buckets(spark, counts, buckets, COUNTS))


def _with_empty_buckets(spark: SparkSession, rows: DataFrame, buckets: list, schema) -> DataFrame:
    """Rows of the touched buckets; a bucket left empty is written as an empty partition.

    A placeholder row with NULL key marks an emptied bucket so the dynamic
    overwrite still replaces it; readers drop rows whose key is NULL.
    """
    marks = spark.createDataFrame([(b,) for b in buckets], "bucket int")
    keys = [f.name for f in schema if f.name != "bucket"]
    empty = marks.join(rows.select("bucket").distinct(), "bucket", "left_anti").select(
        *[F.lit(None).cast(schema[k].dataType).alias(k) for k in keys], "bucket"
    )
    return rows.select(*schema.fieldNames()).unionByName(empty)


def _output(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """An output table; empty when no batch has written it yet (say, every event lacked a company)."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def run_favourites_stream(spark: SparkSession, tables_dir: str, job: str, out_dir: str | None = None,
                          max_files: int | None = None) -> tuple[FavouriteState, StreamingQuery]:
    """Absorb the favourite events landed since the last run; returns the folders and the finished query.

    The query's progress reports the id dedupe: ``numRowsUpdated`` of its
    state operator counts the new ids a batch added.
    """
    state = FavouriteState(stream_dir(spark, job, out_dir, tables_dir))
    events = read_table_stream(spark, tables_dir, "favourite_events", max_files=max_files)
    events = events.where(F.col("code").isNotNull()).dropDuplicates(["event_id"])
    query = run_stream(events, state.absorb, state.checkpoint, job)
    return state, query


def favourites_state_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                            max_files: int | None = None) -> DataFrame:
    """Absorb landed favourite events and return the current favourites table."""
    state, _ = run_favourites_stream(spark, tables_dir, "favourites_state_stream", out_dir, max_files)
    return _output(spark, state.favourites, FAVS).where(F.col("user_id").isNotNull()).select(
        "user_id", "code", "since"
    )


def favourite_counts_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                            max_files: int | None = None) -> DataFrame:
    """Absorb landed favourite events and return users currently starring each company."""
    state, _ = run_favourites_stream(spark, tables_dir, "favourite_counts_stream", out_dir, max_files)
    partial = _output(spark, state.counts, COUNTS).where(F.col("code").isNotNull())
    return partial.groupBy("code").agg(F.sum("users").alias("users"))
