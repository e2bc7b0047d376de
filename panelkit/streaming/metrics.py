"""Keep the metrics table current as stored-panel rows stream in, or as a store gets new versions.

A change to one month moves growth values up to 23 rows later and the
record flag without limit, so the whole history of every company that changed is
recomputed, and nothing else: both tables grow by what changed
(:mod:`panelkit.streaming.deltas`).

* ``panel``: the absorbed rows; of a ``(code, date)`` the latest row counts;
* ``metrics``: metrics per row; of a company the latest computation counts.

There is no watermark: late rows are applied whenever they arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelkit.operators.metrics import METRIC_COLUMNS, compute_metrics
from panelkit.sources import schemas
from panelkit.sources.catalog import read_table_stream
from panelkit.sources.sinks import materialise
from panelkit.sources.versions import VersionedStore
from panelkit.sources.workspace import stream_dir
from panelkit.streaming.common import run_stream
from panelkit.streaming.deltas import DeltaTable

OUTPUT_COLUMNS = ["code", "date", "revenue", "mom", "yoy", "ma3", "ttm", "ttm_yoy", "record", "cum_yoy"]


def _metrics(panel: DataFrame) -> DataFrame:
    return compute_metrics(panel.select("date", "code", "revenue")).select(*METRIC_COLUMNS)


def metrics_table(spark: SparkSession, path: str) -> DeltaTable:
    return DeltaTable(spark, path, _metrics(spark.createDataFrame([], schemas.REVENUE_STORE)).schema, ["code"])


def follow_store(store: VersionedStore, path: str) -> DataFrame:
    """Bring the metrics table at ``path`` up to the store's newest version and return it.

    Only companies that changed since the version the table was computed from
    are read and recomputed.  A run that died between store and metrics is
    made up for by the next one.
    """
    table = metrics_table(store.spark, path)
    newest, done = store.version(), max(table.last(), 0)
    if done < newest:
        panel = store.read()
        if done:
            codes = materialise(store.changed_codes(done))
            table.write(newest, _metrics(panel.join(codes, "code", "left_semi")), codes)
        else:
            table.write(newest, _metrics(panel))
    return table.read()


class MetricsState:
    def __init__(self, spark: SparkSession, base: str):
        self.checkpoint = base.rstrip("/") + "/checkpoint"
        panel = spark.createDataFrame([], schemas.REVENUE_STORE).select("date", "code", "revenue").schema
        self.panel = DeltaTable(spark, base.rstrip("/") + "/panel", panel, ["code", "date"])
        self.metrics = metrics_table(spark, base.rstrip("/") + "/metrics")

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        # Materialised once: the same rows must reach both tables.
        rows = materialise(batch.select("date", "code", "revenue").dropDuplicates(["code", "date"]))
        self.panel.write(batch_id, rows)
        panel = self.panel.read(batch_id + 1).join(rows.select("code"), "code", "left_semi")
        self.metrics.write(batch_id, _metrics(panel))


def metrics_refresh_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           max_files: int | None = None) -> DataFrame:
    """Absorb appended stored-panel rows and return the current metrics table."""
    state = MetricsState(spark, stream_dir(spark, "metrics_refresh_stream", out_dir, tables_dir))
    rows = read_table_stream(spark, tables_dir, "revenue_store", max_files=max_files)
    run_stream(rows, state.absorb, state.checkpoint, "metrics_refresh_stream")
    return state.metrics.read().select(*OUTPUT_COLUMNS)
