"""The recurring refresh as a stream of landed filing pages.

Landed pages are read as a file stream.  Each page is parsed once, in the
batch that absorbs it.  Host choice and dedupe depend on every page landed
for a month (a primary page landing after the mirror replaces the mirror's
rows), so each batch re-decides the months it touches from their parsed
rows:

* ``parsed_rows``: the valid filing rows of absorbed pages, partitioned by
  month and batch (a retried batch rewrites its own folders); rows that
  are not valid never decide a host or a filing, so they are not kept;
* ``page_rows``: ingested rows of every company and month, with the
  ``otc`` row kept when a code is on two markets; touched months are
  replaced;
* ``store``: the starting store upserted with the page rows of watched
  companies up to the cutoff (the page row wins).  It is settled
  after the stream has caught up, also when nothing new landed, so a
  month filed before its cutoff and a company watched later still get in.
  Its first version is the starting store; each run that changes anything
  adds one (:mod:`panelkit.sources.versions`).

The API source is not used.  Late filings and revisions are applied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions.calendar import reporting_cutoff
from panelkit.functions.columns import month_text
from panelkit.operators import filings as Fi
from panelkit.operators.reconcile import STORE_COLUMNS, enrich_entities, filter_watched, panel_changes, prefer_otc
from panelkit.operators.reconcile import upsert_panel, watchlist_dimension
from panelkit.sources import schemas
from panelkit.sources.catalog import path_exists, read_table, read_table_stream
from panelkit.sources.landed_files import many_small_files, stream_page_files
from panelkit.sources.sinks import PARTITION_WRITERS, materialise
from panelkit.sources.versions import VersionedStore
from panelkit.sources.workspace import stream_dir
from panelkit.streaming.common import run_stream, upsert_partitions
from panelkit.streaming.metrics import OUTPUT_COLUMNS, follow_store

DEFAULT_AS_OF = "2026-07-09"


class PageArchive:
    """The valid filing rows of absorbed pages, by month and batch."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path
        nothing = spark.createDataFrame([], schemas.FILING_PAGES)
        self.schema = self._rows(nothing, 0).schema

    @staticmethod
    def _rows(pages: DataFrame, batch_id: int) -> DataFrame:
        keys = {"month": month_text("period"), "batch": F.lit(batch_id).cast("long")}
        return Fi.filing_rows(pages).where("valid").withColumns(keys)

    def add(self, pages: DataFrame, batch_id: int) -> list[str]:
        """Parse the pages of one batch; returns the months they hold rows for."""
        # Dealt by month first: a task that parses pages of many months would write a small file for each.
        rows = self._rows(pages, batch_id).repartition("month", F.pmod(F.xxhash64("path"), F.lit(PARTITION_WRITERS)))
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("month", "batch").parquet(self.path)
        mine = self.spark.read.schema(self.schema).parquet(self.path).where(F.col("batch") == batch_id)
        return [r[0] for r in mine.select("month").distinct().collect()]

    def filings(self, months: list[str] | None = None) -> DataFrame:
        """One filing per company, month and market, decided over all absorbed pages (of ``months``)."""
        if not path_exists(self.spark, self.path):
            return Fi.first_filings(Fi.on_chosen_pages(self.spark.createDataFrame([], self.schema)))
        rows = self.spark.read.schema(self.schema).parquet(self.path)
        return Fi.first_filings(Fi.on_chosen_pages(rows if months is None else rows.where(F.col("month").isin(months))))


class RefreshState:
    def __init__(self, spark: SparkSession, tables_dir: str, base: str, as_of: str):
        self.spark = spark
        self.tables_dir = tables_dir
        base = base.rstrip("/")
        self.checkpoint = base + "/checkpoint"
        self.archive = PageArchive(spark, base + "/parsed_rows")
        self.page_rows = base + "/page_rows"
        self.store = VersionedStore(spark, base + "/store")
        self.metrics = base + "/metrics"
        self.cutoff = reporting_cutoff(as_of)

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        months = self.archive.add(batch, batch_id)  # at most the months landed in the batch
        if not months:
            return
        rows = self.archive.filings(months).select(
            month_text("period").alias("date"), "code", "name_zh", "market", "revenue",
            F.lit(None).cast("string").alias("name_ko"), F.lit(None).cast("string").alias("sector"),
        )
        upsert_partitions(spark, self.page_rows, "date", _mark_months(spark, prefer_otc(rows).select(*STORE_COLUMNS), months))

    def settle(self) -> None:
        """Bring the store in line with all absorbed pages, the cutoff and the watchlist."""
        spark = self.spark
        if not path_exists(spark, self.page_rows):
            return
        watch = watchlist_dimension(read_table(spark, self.tables_dir, "watchlist"))
        pages = spark.read.schema(schemas.REVENUE_STORE).parquet(self.page_rows)
        pages = pages.where(F.col("code").isNotNull() & (F.col("date") <= self.cutoff)).drop("name_ko", "sector")
        pages = enrich_entities(filter_watched(pages, watch), watch).select(*STORE_COLUMNS)
        self.store.replace(materialise(upsert_panel(self.store.read(version=1), pages)))

    def run(self, max_files: int | None = None) -> VersionedStore:
        """Absorb the pages landed since the last run; returns the store."""
        self.store.start(read_table(self.spark, self.tables_dir, "revenue_store", missing_ok=True))
        pages = read_table_stream(self.spark, self.tables_dir, "filing_pages", max_files=max_files)
        run_stream(pages, self.absorb, self.checkpoint, "refresh_store_stream")
        self.settle()
        return self.store


def _mark_months(spark: SparkSession, rows: DataFrame, months: list[str]) -> DataFrame:
    """Rows per touched month; a month left without rows gets a NULL-code marker row."""
    marks = spark.createDataFrame([(m,) for m in months], "date string")
    empty = marks.join(rows.select("date").distinct(), "date", "left_anti")
    filler = empty.select(*[F.lit(None).cast(f.dataType).alias(f.name) if f.name != "date" else F.col("date")
                            for f in schemas.REVENUE_STORE])
    return rows.unionByName(filler.select(*STORE_COLUMNS))


def refresh_store_stream(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF,
                         out_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Absorb landed filing pages into the store and return the refreshed store."""
    base = stream_dir(spark, "refresh_store_stream", out_dir, tables_dir)
    return RefreshState(spark, tables_dir, base, as_of).run(max_files).read()


def publish_store_version(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF,
                          out_dir: str | None = None, since: int = 1) -> DataFrame:
    """Refresh the store as a new version and return the company-months that differ from version ``since``.

    Version 1 is the store that the first run started from.  Later jobs read
    the list to recompute only what changed.
    """
    base = stream_dir(spark, "publish_store_version", out_dir, tables_dir)
    store = RefreshState(spark, tables_dir, base, as_of).run()
    return panel_changes(store.read(version=since), store.read())


def monthly_update_stream(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF,
                          out_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """The recurring run: absorb landed pages into the store, then recompute the metrics of the companies it changed."""
    state = RefreshState(spark, tables_dir, stream_dir(spark, "monthly_update_stream", out_dir, tables_dir), as_of)
    return follow_store(state.run(max_files), state.metrics).select(*OUTPUT_COLUMNS)


def ingest_landed_files(spark: SparkSession, folder: str, hosts: DataFrame, out_dir: str | None = None,
                        max_files: int | None = None) -> DataFrame:
    """Filing rows of all page files below ``folder``; each run parses only files that landed since the last.

    ``hosts`` is the ``mirror_hosts`` table;
    :func:`panelkit.sources.landed_files.read_page_files` describes the file names.
    """
    base = stream_dir(spark, "ingest_landed_files", out_dir, folder)
    archive = PageArchive(spark, base + "/parsed_rows")
    files = stream_page_files(spark, folder, hosts, max_files)
    with many_small_files(spark):
        run_stream(files, lambda batch, number: archive.add(batch, number) and None, base + "/checkpoint", "ingest_landed_files")
    return archive.filings().select(*Fi.INGEST_COLUMNS)
