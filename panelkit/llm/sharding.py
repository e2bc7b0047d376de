"""Splitting documents into shards of nearly equal size, with equal texts in one shard.

Everything here is DataFrame and SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.sources.workspace import ensure_checkpoint_dir

#: Texts are ordered by hash; those of one bucket move together, which keeps the search small at any data size.
BUCKETS = 1 << 16
#: Texts whose copies fill this part of a shard are placed by themselves.
HEAVY_PART = 1 / 64
#: Rows of a shard are numbered in so many independent cells.
CELLS = 256


def _shards_needed(sizes: str, capacity: str) -> str:
    """SQL for the number of shards a greedy fill takes when none may exceed ``capacity``."""
    return f"""aggregate({sizes}, named_struct('n', 1L, 'load', 0L),
        (s, x) -> if(s.load + x <= {capacity}, named_struct('n', s.n, 'load', s.load + x), named_struct('n', s.n + 1, 'load', x)),
        s -> s.n)"""


def smallest_capacity(sizes: str, shards: int) -> Column:
    """The smallest capacity for which contiguous groups of ``sizes`` fit into ``shards`` shards, by binary search."""
    low = f"greatest(array_max({sizes}), cast(ceil(aggregate({sizes}, 0L, (a, x) -> a + x) / {shards}) as bigint))"
    needed = _shards_needed(sizes, "((r.low + r.high) div 2)")
    return F.expr(f"""aggregate(sequence(1, 62), named_struct('low', {low}, 'high', {low} + array_max({sizes})),
        (r, i) -> if(r.low >= r.high, r, if({needed} <= {shards},
            named_struct('low', r.low, 'high', (r.low + r.high) div 2),
            named_struct('low', (r.low + r.high) div 2 + 1, 'high', r.high))),
        r -> r.high)""")


def cuts(units: str, shards: int, even: bool) -> Column:
    """Names of the first unit of every shard but the first, none fuller than ``capacity``.

    If ``even``, a shard also ends where it comes closest to the mean of what
    is left, so the last shard isn't short of what the others hold too much.
    """
    aim = f"s.load + x.size / 2 > s.left / greatest({shards} - size(s.cuts), 1)" if even else "false"
    return F.expr(f"""aggregate({units},
        named_struct('load', 0L, 'left', aggregate({units}, 0L, (a, x) -> a + x.size), 'cuts', cast(array() as array<string>)),
        (s, x) -> if(s.load > 0 and (s.load + x.size > capacity or {aim}),
            named_struct('load', x.size, 'left', s.left - s.load, 'cuts', concat(s.cuts, array(x.unit))),
            named_struct('load', s.load + x.size, 'left', s.left, 'cuts', s.cuts)),
        s -> s.cuts)""")


def shard_documents(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text", overhead: int = 16) -> DataFrame:
    """``(id_col, size, text_crc32, shard, slot)`` for every row.

    A document's size is its text's UTF-8 bytes plus ``overhead``; a null text
    counts as empty.  Texts that alone fill a fair share or more get shards
    of their own.  All others, in the order of their hash, are cut into
    contiguous shards whose largest is as small as possible.  ``slot`` numbers
    each shard's rows from 0 without gaps.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + F.lit(overhead)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text_key"),
    )
    # Only these few numbers per document are used from here on, not the texts.
    rows = rows.withColumn("bucket", F.lpad(F.hex(F.pmod("text_key", F.lit(BUCKETS))), 4, "0")).checkpoint()
    buckets = rows.groupBy("bucket").agg(F.sum("size").alias("size")).checkpoint()
    heavy_size = (buckets.agg(F.sum("size")).first()[0] or 0) / shards * HEAVY_PART
    # At most shards / HEAVY_PART buckets and texts can be so large.
    crowded = F.broadcast(buckets.where(F.col("size") >= heavy_size).select("bucket"))
    heavy = rows.join(crowded, "bucket").groupBy("text_key").agg(F.sum("size").alias("heavy")).where(F.col("heavy") >= heavy_size).checkpoint()

    # Peel off texts that are as large as the mean of what would be left.
    total, alone = int(heavy_size / HEAVY_PART * shards), []
    for r in heavy.orderBy(F.desc("heavy"), "text_key").limit(shards - 1).collect():
        if r.heavy * (shards - len(alone)) < total:
            break
        alone.append(r.text_key)
        total -= r.heavy
    rest = shards - len(alone)

    unit = F.when(F.col("heavy").isNull(), F.col("bucket")).otherwise(F.concat("bucket", F.lit("+"), F.hex("text_key")))
    named = rows.join(F.broadcast(heavy), "text_key", "left").withColumn("unit", unit)
    own = F.array_position(F.lit(alone).cast("array<bigint>"), F.col("text_key"))
    units = named.where(own == 0).groupBy("unit").agg(F.sum("size").alias("size"))
    plan = units.agg(F.array_sort(F.collect_list(F.struct("unit", "size"))).alias("units")).where("size(units) > 0")
    plan = plan.withColumn("capacity", smallest_capacity("units.size", rest))
    plan = plan.select(cuts("units", rest, True).alias("even"), cuts("units", rest, False).alias("greedy")).first()
    firsts = [] if plan is None else plan.even if len(plan.even) < rest else plan.greedy

    shard = F.when(own > 0, rest + own - 1).otherwise(F.size(F.filter(F.lit(firsts).cast("array<string>"), lambda c: c <= F.col("unit"))))
    placed = named.withColumns({"shard": shard.cast("int"), "cell": F.pmod(F.xxhash64("id"), F.lit(CELLS))})
    counts = placed.groupBy("shard", "cell").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select("shard", "cell", F.coalesce(before, F.lit(0)).alias("first"))
    place = F.row_number().over(Window.partitionBy("shard", "cell").orderBy("id", "text_key"))
    numbered = placed.withColumn("place", place).join(F.broadcast(offsets), ["shard", "cell"])
    return numbered.select(F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("first") + F.col("place") - 1).alias("slot"))
