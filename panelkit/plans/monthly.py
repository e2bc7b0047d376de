"""The whole monthly run from one store, and the panel of the companies a watchlist file names."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.operators import reports as R
from panelkit.operators.reconcile import STORE_COLUMNS, enrich_entities, filter_watched, watchlist_dimension
from panelkit.plans.refresh import DEFAULT_AS_OF, DEFAULT_START, refresh, refresh_entity_gaps
from panelkit.sources.landed_files import read_watchlist_file
from panelkit.sources.sinks import write_json_lines, write_table
from panelkit.sources.versions import VersionedStore
from panelkit.sources.workspace import run_dir
from panelkit.streaming.metrics import follow_store


def monthly_update(
    spark: SparkSession,
    tables_dir: str,
    as_of: str = DEFAULT_AS_OF,
    start: str = DEFAULT_START,
    source: str = "auto",
    out_dir: str | None = None,
    store_path: str | None = None,
    generated_at: _dt.datetime | None = None,
) -> DataFrame:
    """Refresh the store, then build metrics, dashboard payload and growth report from it; returns the payload.

    With ``store_path`` that store gets a new version, and only the metrics of
    companies it changed are recomputed; they are kept beside it, in
    ``<store_path>/metrics``.  ``companies``, ``metadata``, ``report``, ``csv`` and
    ``summary`` are written to ``out_dir``.  Raises if there is neither a store nor new data.
    """
    base = run_dir(spark, "monthly_update", out_dir, tables_dir)
    refresh(spark, tables_dir, as_of, start, source, out_dir=base, store_path=store_path)
    store = VersionedStore(spark, store_path or base + "/store")
    attributes = store.read().select("code", "date", "name_zh", "market", "name_ko", "sector")
    metrics = follow_store(store, f"{store.path}/metrics").join(attributes, ["code", "date"])

    payload = R.dashboard_payload(metrics)
    write_json_lines(payload, base + "/companies")
    when = generated_at or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    write_json_lines(R.payload_metadata(store.read(), when).coalesce(1), base + "/metadata")
    write_table(R.yoy_report(metrics), base + "/report")
    return spark.read.schema(payload.schema).json(base + "/companies")


def watched_panel(
    spark: SparkSession,
    tables_dir: str,
    watchlist_file: str,
    as_of: str = DEFAULT_AS_OF,
    start: str = DEFAULT_START,
    out_dir: str | None = None,
    store_path: str | None = None,
) -> DataFrame:
    """The panel of the companies in a watchlist file, named and grouped as the file says.

    Companies new in the file are filled in from pages and API first.  The
    store keeps revenue of companies that left the file, and the names and
    sectors it was given; those of the file are joined to it, so an edit holds for old months too.
    The panel is also written to ``<out_dir>/panel``, where report jobs can read it as ``store_path``.
    """
    base = run_dir(spark, "watched_panel", out_dir, tables_dir)
    watch = watchlist_dimension(read_watchlist_file(spark, watchlist_file))
    store = refresh_entity_gaps(spark, tables_dir, watch, as_of, start, base, store_path)
    write_table(enrich_entities(filter_watched(store, watch), watch).select(*STORE_COLUMNS).sort("code", "date"), base + "/panel")
    return spark.read.parquet(base + "/panel").select(*[F.col(c) for c in STORE_COLUMNS])
