"""Watchlist dimension, enrichment, source preference and upsert into the panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.functions.columns import is_otc

STORE_COLUMNS = ["date", "code", "name_zh", "market", "revenue", "name_ko", "sector"]


def watchlist_dimension(watchlist: DataFrame) -> DataFrame:
    """One row per code: every attribute from its entry with the highest ``entry_no``."""
    attrs = ["entry_no", "market", "name_zh", "name_ko", "sector"]
    return (
        watchlist.groupBy("code")
        .agg(F.max_by(F.struct(*attrs), "entry_no").alias("e"))
        .select("code", *[F.col("e")[a].alias(a) for a in attrs])
    )


def filter_watched(df: DataFrame, watch_dim: DataFrame) -> DataFrame:
    """Keep rows whose code is watched (exact text match)."""
    return df.join(watch_dim.select("code"), "code", "left_semi")


def enrich_entities(df: DataFrame, watch_dim: DataFrame, columns=("name_ko", "sector")) -> DataFrame:
    """Attach watchlist attributes; unknown codes get NULL.

    The dimension has one row per company.  Spark broadcasts it when its
    size estimate is under the broadcast threshold and falls back to a
    shuffle join otherwise, so no hint is forced here.
    """
    dim = watch_dim.select("code", *columns)
    return df.drop(*[c for c in columns if c in df.columns]).join(dim, "code", "left")


def prefer_otc(rows: DataFrame, key=("date", "code")) -> DataFrame:
    """One row per key: the row of a market whose name starts with ``otc`` wins.

    Among several such rows (or none) the lexically greatest market wins, so
    the choice is deterministic.
    """
    w = Window.partitionBy(*key).orderBy(F.desc(is_otc("market")), F.desc("market"))
    return rows.withColumn("_pick", F.row_number().over(w)).where("_pick = 1").drop("_pick")


def upsert_panel(existing: DataFrame, new_rows: DataFrame, key=("date", "code")) -> DataFrame:
    """Merge on ``key``: a new row replaces the stored row with the same key.

    Written as a union plus an anti-join of the stored rows, so no window or
    sort over a key is needed and the result does not depend on row order.
    ``new_rows`` must be unique on ``key``.
    """
    new_rows = new_rows.select(*STORE_COLUMNS)
    kept = existing.select(*STORE_COLUMNS).join(new_rows.select(*key), list(key), "left_anti")
    return kept.unionByName(new_rows)


def panel_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """The ``(date, code)`` rows in which two panels differ, with ``change`` and ``old_revenue``.

    ``change`` is ``added`` or ``removed`` for a row that only one of them has,
    ``revised`` if the revenue differs, else ``relabelled``.  All other columns
    hold the values of ``after`` (of a removed row, only its date and code).
    """
    values = [c for c in STORE_COLUMNS if c not in ("date", "code")]
    old = before.select("date", "code", F.struct(*values).alias("old"))
    new = after.select("date", "code", F.struct(*values).alias("new"))
    change = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .when(~F.col("old.revenue").eqNullSafe(F.col("new.revenue")), "revised")
        .when(~F.col("old").eqNullSafe(F.col("new")), "relabelled")
    )
    both = old.join(new, ["date", "code"], "full").withColumn("change", change).where(F.col("change").isNotNull())
    return both.select("date", "code", "change", F.col("old.revenue").alias("old_revenue"), *[F.col("new")[c].alias(c) for c in values])
