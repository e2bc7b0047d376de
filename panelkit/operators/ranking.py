"""Distributed dense numbering of rows in a total order.

``Window.orderBy(...)`` without ``partitionBy`` moves every row into one task.
:func:`number_rows` instead range-partitions the rows on the sort key,
numbers them inside each partition, and adds each partition's offset taken
from a table with one row per partition.  The sort key must be a total order
(end it with a unique column) so that numbers are reproducible.  The numbered
rows are checkpointed (eagerly) so that sizes and rows agree even when tasks
are retried.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.sources.workspace import ensure_checkpoint_dir

_LOW_BITS = (1 << 33) - 1


def number_rows(df: DataFrame, order: list[Column], name: str, partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1, 2, ... following ``order`` over the whole DataFrame."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        # monotonically_increasing_id holds the partition index in the upper
        # bits and the row's position in its partition in the lower 33 bits.
        .withColumn("_rid", F.monotonically_increasing_id())
        .withColumns({"_part": F.shiftright("_rid", 33), "_local": F.col("_rid").bitwiseAND(_LOW_BITS)})
    )
    # Both the partition sizes and the rows must see the same partitions, so
    # the numbered rows are pinned in the shared checkpoint folder first.
    ensure_checkpoint_dir(spark)
    ranged = ranged.checkpoint(eager=True)
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: the running total gives each partition's offset.
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    out = ranged.join(F.broadcast(offsets), "_part").withColumn(
        name, (F.coalesce(F.col("_off"), F.lit(0)) + F.col("_local") + 1).cast("int")
    )
    return out.drop("_rid", "_part", "_local", "_off")


def number_within(df: DataFrame, group: list[str], order: list[Column], name: str) -> DataFrame:
    """Number rows from 1 inside each group, for groups that may be huge.

    Rows are numbered over ``(group, order)`` with :func:`number_rows`, then
    each group's first number is subtracted; no group is ever gathered into
    a single task.
    """
    numbered = number_rows(df, [*[F.col(g) for g in group], *order], "_global")
    starts = numbered.groupBy(*group).agg(F.min("_global").alias("_start"))
    return (
        numbered.join(starts, group)
        .withColumn(name, (F.col("_global") - F.col("_start") + 1).cast("int"))
        .drop("_global", "_start")
    )
