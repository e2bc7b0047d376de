"""A stored panel whose refreshes appear all at once, and the rows each of them changed.

A versioned store is a folder:

* ``data/<n>/year=<year>``: the years that version ``n`` changed, as a whole;
* ``changes/<n>``: the company-months it added, revised, relabelled or removed
  (none for the first version, which added all of them);
* ``versions/<n>``: for every year, the version that holds its rows.

The last is written last, and a version exists once it is complete.  So
readers see the store before or after a refresh, never half of it, and a run
that dies leaves the version before it in place.  Files of earlier versions stay; remove
them when nobody reads those versions any more.  One job at a time may write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.operators.quality import StoreValidationError, validate_store
from panelkit.operators.reconcile import STORE_COLUMNS, panel_changes, upsert_panel
from panelkit.sources import schemas
from panelkit.sources.catalog import MissingTableError, complete_folders, path_exists
from panelkit.sources.sinks import materialise, write_store, write_table

YEAR = "substring(date, 1, 4)"


class VersionedStore:
    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path.rstrip("/")

    def version(self) -> int:
        """The newest complete version; 0 for a store without any."""
        return max(complete_folders(self.spark, self.path + "/versions"), default=0)

    def holders(self, version: int | None = None) -> dict[str, int]:
        """For each year of a version, the version whose files hold it (one entry a year)."""
        version = self.version() if version is None else version
        if not version:
            return {}
        return {r.year: r.version for r in self.spark.read.schema("year string, version int").json(f"{self.path}/versions/{version}").collect()}

    def read(self, version: int | None = None, years: list[str] | None = None) -> DataFrame:
        """The rows of a version (the newest by default); with ``years`` only those years' files are opened."""
        held = self.holders(version)
        paths = [f"{self.path}/data/{n}/year={y}" for y, n in sorted(held.items()) if years is None or y in years]
        if not paths:
            return self.spark.createDataFrame([], schemas.REVENUE_STORE)
        return self.spark.read.schema(schemas.REVENUE_STORE).parquet(*paths)

    def changes(self, version: int) -> DataFrame:
        """What one version changed, as :func:`panelkit.operators.reconcile.panel_changes` describes it."""
        if version == 1:  # every row is new
            return panel_changes(self.read(version=0), self.read(version=1))
        return self.spark.read.parquet(f"{self.path}/changes/{version}")

    def changed_codes(self, after: int) -> DataFrame:
        """Companies that any version after ``after`` changed."""
        lists = [self.changes(n).select("code") for n in range(after + 1, self.version() + 1)]
        found = self.spark.createDataFrame([], "code string")
        for codes in lists:
            found = found.union(codes)
        return found.distinct()

    def start(self, panel: DataFrame) -> int:
        """Take ``panel`` as the first version, unless there is one."""
        return self.version() or self._publish(panel, None, [])

    def upsert(self, rows: DataFrame) -> int:
        """Merge rows by ``(date, code)`` into the store; only years with new or different rows are read and written.

        ``rows`` must be materialised.  Rows that change nothing make no new version.
        """
        years = [r[0] for r in rows.selectExpr(YEAR).distinct().collect()]
        changes = materialise(panel_changes(self.read(years=years), rows).where("change <> 'removed'"))
        touched = [r[0] for r in changes.selectExpr(YEAR).distinct().collect()]
        if not touched:
            return self.version()
        return self._publish(upsert_panel(self.read(years=touched), changes.select(*STORE_COLUMNS)), changes, touched)

    def replace(self, panel: DataFrame) -> int:
        """Make the store equal to ``panel`` (materialised); only years that differ are written."""
        changes = materialise(panel_changes(self.read(), panel))
        touched = [r[0] for r in changes.selectExpr(YEAR).distinct().collect()]
        return self._publish(panel.where(F.expr(YEAR).isin(touched)), changes, touched) if touched else self.version()

    def _publish(self, rows: DataFrame, changes: DataFrame | None, years: list[str]) -> int:
        """Write ``rows``, all rows of ``years``, as the next version."""
        number = self.version() + 1
        rows = materialise(rows.select(*STORE_COLUMNS))
        problems = validate_store(rows).limit(5).collect()
        if problems:
            raise StoreValidationError(f"refreshed panel has problems: {[r.asDict() for r in problems]}")
        left = [r[0] for r in rows.selectExpr(YEAR).distinct().collect()]
        if left:
            write_store(rows, f"{self.path}/data/{number}")
        if changes is not None:
            write_table(changes, f"{self.path}/changes/{number}")
        held = {y: n for y, n in self.holders().items() if y not in years} | dict.fromkeys(left, number)
        listed = self.spark.createDataFrame(sorted(held.items()), "year string, version int")
        listed.coalesce(1).write.mode("overwrite").json(f"{self.path}/versions/{number}")
        return number


def read_store(spark: SparkSession, path: str, missing_ok: bool = False) -> DataFrame:
    """A stored panel at its own path: the newest version, or a plain Parquet file or folder."""
    store = VersionedStore(spark, path)
    if store.version():
        return store.read()
    if not path_exists(spark, path):
        if missing_ok:
            return spark.createDataFrame([], schemas.REVENUE_STORE)
        raise MissingTableError(f"revenue store not found at {path}")
    df = spark.read.parquet(path)
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schemas.REVENUE_STORE])
