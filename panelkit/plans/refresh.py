"""The refresh runs: fill the stored panel from landed pages or the fallback API.

By default a refresh reads the ``revenue_store`` table of the tables folder
and writes the refreshed store (Parquet by year, sorted by code and date),
a CSV copy and a one-row summary into its job folder; the inputs are never
modified, so a rerun with the same inputs writes the same store.  With
``store_path`` the store at that path gets a new version instead, for which
only the years that receive new rows are read, checked and written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions.calendar import reporting_cutoff
from panelkit.functions.columns import month_text
from panelkit.operators import filings as Fi
from panelkit.operators.periods import missing_entity_periods, missing_periods
from panelkit.operators.reconcile import (
    STORE_COLUMNS,
    enrich_entities,
    filter_watched,
    prefer_otc,
    upsert_panel,
    watchlist_dimension,
)
from panelkit.operators.reports import panel_summary
from panelkit.plans.api_ingest import ingest_api
from panelkit.sources.catalog import path_exists, read_table, table_path
from panelkit.sources.sinks import export_csv, materialise, write_table
from panelkit.sources.versions import VersionedStore, read_store
from panelkit.sources.workspace import run_dir

DEFAULT_AS_OF = "2026-07-09"
DEFAULT_START = "2019-01"


class NoDataError(RuntimeError):
    """Neither a store nor any new rows: nothing to refresh from."""


def current_store(spark: SparkSession, tables_dir: str, store_path: str | None) -> tuple[DataFrame, bool]:
    """The store to refresh, and whether it exists (a missing store counts as empty)."""
    if store_path:
        if path_exists(spark, store_path):
            return read_store(spark, store_path), True
        return read_store(spark, store_path, missing_ok=True), False
    exists = path_exists(spark, table_path(tables_dir, "revenue_store"))
    return read_table(spark, tables_dir, "revenue_store", missing_ok=True), exists


def page_rows(spark: SparkSession, tables_dir: str, months: DataFrame | None = None) -> DataFrame:
    """Filing rows as store rows: ``date`` text, one market per ``(date, code)`` (``otc`` preferred).

    With ``months`` (a ``date`` column of ``YYYY-MM`` text) only pages of
    those months are parsed: a refresh parses the few months it fills, not
    the whole landed history.
    """
    pages = read_table(spark, tables_dir, "filing_pages")
    if months is not None:
        pages = Fi.pages_in_months(pages, months)
    filings = Fi.ingest_pages(pages)
    rows = filings.select(month_text("period").alias("date"), "code", "name_zh", "market", "revenue")
    return prefer_otc(rows)


def finish(spark: SparkSession, store: DataFrame, new_rows: DataFrame, had_store: bool, work: str,
           store_path: str | None) -> DataFrame:
    """Merge the new rows into the store, save a CSV copy and a summary; return the saved store.

    New rows are checkpointed once, so ingest runs a single time however many
    checks and sinks follow.  A store that has no versions yet (the given
    table, or a plain one at ``store_path``) is merged into the first one.
    """
    new_rows = materialise(new_rows)
    if not had_store and new_rows.isEmpty():
        raise NoDataError("no stored panel and no new rows from any source")
    target = VersionedStore(spark, store_path or work + "/store")
    if target.version():
        target.upsert(new_rows)
    else:
        target.start(upsert_panel(store, new_rows))
    saved = target.read()
    export_csv(saved, work + "/csv")
    write_table(panel_summary(saved).coalesce(1), work + "/summary")
    return saved


def refresh(
    spark: SparkSession,
    tables_dir: str,
    as_of: str = DEFAULT_AS_OF,
    start: str = DEFAULT_START,
    source: str = "auto",
    watched_only: bool = True,
    out_dir: str | None = None,
    job: str = "refresh_store_batch",
    store_path: str | None = None,
) -> DataFrame:
    """Find months missing from the store, take rows from pages or the API, merge them in.

    ``source`` is ``auto`` (pages, or the API when the pages give no rows),
    ``pages`` or ``api``.  The fallback decision covers the whole run, as
    one scalar over the batch, never per month or per company.
    """
    if source not in ("auto", "pages", "api"):
        raise ValueError(f"source must be 'auto', 'pages' or 'api', not {source!r}")
    work = run_dir(spark, job, out_dir, tables_dir)
    store, had_store = current_store(spark, tables_dir, store_path)
    cutoff = reporting_cutoff(as_of)
    watch = watchlist_dimension(read_table(spark, tables_dir, "watchlist"))
    targets = missing_periods(spark, store, start, cutoff)

    pages = page_rows(spark, tables_dir, targets).join(targets, "date", "left_semi")
    if watched_only:
        pages = filter_watched(pages, watch)
    candidates = pages.withColumn("_src", F.lit(1))
    if source in ("auto", "api") and watched_only:
        has_targets = targets.select(F.count(F.lit(1))).scalar() > 0
        api = (
            ingest_api(read_table(spark, tables_dir, "api_responses"), watch, cutoff)
            .join(store.select("date").distinct(), "date", "left_anti")
            .where(has_targets)
            .withColumn("_src", F.lit(2))
        )
        candidates = api if source == "api" else candidates.unionByName(api)
    if source == "auto":
        # Both sources are computed once; the choice is then a scalar over them.
        candidates = materialise(candidates)
        first = candidates.select(F.min("_src")).scalar()
        candidates = candidates.where(F.col("_src") == first)
    new_rows = enrich_entities(candidates.drop("_src"), watch).select(*STORE_COLUMNS)
    return finish(spark, store, new_rows, had_store, work, store_path)


def refresh_store_batch(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF,
                        start: str = DEFAULT_START, source: str = "auto", out_dir: str | None = None,
                        store_path: str | None = None) -> DataFrame:
    """The monthly refresh run over watched companies."""
    return refresh(spark, tables_dir, as_of, start, source, True, out_dir, "refresh_store_batch", store_path)


def refresh_store_all_companies(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF,
                                start: str = DEFAULT_START, out_dir: str | None = None,
                                store_path: str | None = None) -> DataFrame:
    """Market-wide refresh: every company found on the pages of the target months."""
    return refresh(spark, tables_dir, as_of, start, "pages", False, out_dir, "refresh_store_all_companies",
                   store_path)


def refresh_entity_gaps(spark: SparkSession, tables_dir: str, watch: DataFrame, as_of: str, start: str, work: str,
                        store_path: str | None) -> DataFrame:
    """Fill the company-months that the store lacks for the companies of ``watch`` (one row per code)."""
    store, had_store = current_store(spark, tables_dir, store_path)
    cutoff = reporting_cutoff(as_of)
    targets = missing_entity_periods(store, watch.select("code"), start, cutoff)
    # Used twice, so the pages are parsed once.
    from_pages = materialise(page_rows(spark, tables_dir, targets).join(targets, ["date", "code"], "left_semi"))
    rest = targets.join(from_pages.select("date", "code"), ["date", "code"], "left_anti")
    from_api = ingest_api(read_table(spark, tables_dir, "api_responses"), watch, cutoff).join(
        rest, ["date", "code"], "left_semi"
    )
    candidates = from_pages.unionByName(from_api.select(*from_pages.columns))
    new_rows = enrich_entities(candidates, watch).select(*STORE_COLUMNS)
    return finish(spark, store, new_rows, had_store, work, store_path)


def refresh_store_entity_gaps(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF,
                              start: str = DEFAULT_START, out_dir: str | None = None,
                              store_path: str | None = None) -> DataFrame:
    """Refresh by company-month: fill late filers and newly watched companies.

    Targets are the watched ``(date, code)`` pairs the store lacks; pages
    supply them first and the API fills the targets pages do not cover.
    Existing rows are never changed.  With ``store_path`` that store gets a
    new version; otherwise the result is a new store built from the given one.
    """
    watch = watchlist_dimension(read_table(spark, tables_dir, "watchlist"))
    work = run_dir(spark, "refresh_store_entity_gaps", out_dir, tables_dir)
    return refresh_entity_gaps(spark, tables_dir, watch, as_of, start, work, store_path)
