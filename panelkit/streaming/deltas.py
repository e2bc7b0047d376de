"""Tables that grow by what changed: each write adds rows of some groups, and a group's latest write counts.

A write is a folder of its own, so it costs as much as the rows it brings,
however large the table is, and readers see all of it or nothing.  Every
so often a write carries the whole table, so that readers need not open all folders before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructType

from panelkit.sources.catalog import complete_folders

#: After so many small writes the next one carries the whole table.
WRITES_BETWEEN_FULL = 16


class DeltaTable:
    """Rows of ``schema`` in groups of equal ``key`` columns, below ``path``."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, key: list[str]) -> None:
        self.spark, self.path, self.schema, self.key = spark, path.rstrip("/"), schema, key
        self.stored = StructType([*schema.fields]).add("_write", LongType()).add("_gone", BooleanType())

    def _writes(self, before: int | None) -> tuple[int, list[int]]:
        """The newest whole write (-1 if none) and the small ones after it."""
        full, small = (complete_folders(self.spark, f"{self.path}/{kind}") for kind in ("full", "changes"))
        start = max((n for n in full if before is None or n < before), default=-1)
        return start, [n for n in small if n > start and (before is None or n < before)]

    def last(self) -> int:
        """Number of the newest write; -1 for a table without any."""
        start, small = self._writes(None)
        return max([start, *small])

    def read(self, before: int | None = None) -> DataFrame:
        """The table, or as it was before a write."""
        start, small = self._writes(before)
        paths = [f"{self.path}/full/{start}"] * (start >= 0) + [f"{self.path}/changes/{n}" for n in small]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        newest = F.max("_write").over(Window.partitionBy(*self.key))
        rows = self.spark.read.schema(self.stored).parquet(*paths).withColumn("_newest", newest)
        return rows.where("_write = _newest and not _gone").select(*self.schema.names)

    def write(self, number: int, rows: DataFrame, touched: DataFrame | None = None) -> None:
        """Replace groups; ``touched`` names groups (by key) that may have no rows left.

        Writing a number again replaces that write, so a retried batch changes nothing.
        """
        new = rows.select(*self.schema.names, F.lit(number).cast("long").alias("_write"), F.lit(False).alias("_gone"))
        if touched is not None:
            empty = touched.select(*self.key).distinct().join(rows.select(*self.key), self.key, "left_anti")
            blank = [F.col(f.name) if f.name in self.key else F.lit(None).cast(f.dataType).alias(f.name) for f in self.schema]
            new = new.union(empty.select(*blank, F.lit(number).cast("long"), F.lit(True)))
        kind = "changes"
        if len(self._writes(number)[1]) >= WRITES_BETWEEN_FULL:
            kept = self.read(number).join(new.select(*self.key), self.key, "left_anti").select(*self.schema.names)
            new = new.where("not _gone").union(kept.select("*", F.lit(number).cast("long"), F.lit(False)))
            kind = "full"
        new.write.mode("overwrite").parquet(f"{self.path}/{kind}/{number}")
