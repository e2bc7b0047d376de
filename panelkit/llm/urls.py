"""Judging URLs by a list of hosts and paths.

Everything here is DataFrame and SQL expressions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: 64-bit blocks of the filter (8 bytes each).  A list of more than about four entries a
#: block still gives right results, but the filter passes more candidates on to the join.
FILTER_BLOCKS = 1 << 14


def url_parts(url: str) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL column; both empty for a null or one without ``://``."""
    host, path = (F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)([^?#]*)", k), F.lit("")) for k in (1, 2))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def _block(key: Column | str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(FILTER_BLOCKS)).cast("int")


def _bits(key: Column | str) -> Column:
    """A 64-bit word with the key's four bits set."""
    other = F.xxhash64(key, F.lit("bits"))
    words = [
        F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(other, 6 * k).bitwiseAND(63).cast("int")) for k in range(4)
    ]
    return words[0].bitwiseOR(words[1]).bitwiseOR(words[2]).bitwiseOR(words[3])


def blocked_filter(keys: DataFrame) -> DataFrame:
    """One row with an array of ``FILTER_BLOCKS`` words: a Bloom filter in which a key's bits share one word."""
    words = keys.select(_block("key").alias("block"), _bits("key").alias("bits")).groupBy("block").agg(F.bit_or("bits").alias("bits"))
    every = keys.sparkSession.range(FILTER_BLOCKS).select(F.col("id").cast("int").alias("block"))
    filled = every.join(words, "block", "left").select("block", F.coalesce("bits", F.lit(0)).alias("bits"))
    return filled.agg(F.array_sort(F.collect_list(F.struct("block", "bits"))).alias("words")).select("words.bits")


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", keep: tuple[str, ...] = ("page_id",), default: str = "allow") -> DataFrame:
    """``(*keep, host, path, rule, verdict)`` for every row of ``pages``.

    ``rules`` has ``host``, ``path`` and ``verdict``.  A rule fits its host
    and all its subdomains if the URL's path starts with the rule's path.  The longest
    fitting rule wins (for one listed with two verdicts, ``block``), and a URL without one gets ``default``.
    Rules with nulls are left out.

    Each URL offers a candidate for every combination of host labels and
    path length in the list.  A blocked Bloom filter drops nearly all of
    those that aren't listed, and an exact join removes the rest.  A URL of
    which no candidate passes the filter gets its verdict without the join.
    """
    listed = rules.dropna(subset=["host", "path", "verdict"]).groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    listed = listed.withColumn("key", F.concat("host", F.lit("\n"), "path"))
    # Distinct shapes: at most the labels of a host times the lengths of a path.
    shapes = listed.select(F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("length")).distinct()
    shapes = [(r.labels, r.length) for r in shapes.orderBy("labels", "length").collect()]
    words = blocked_filter(listed).scalar()
    host, path = url_parts(url_col)
    urls = pages.select(F.struct(*keep).alias("kept"), host.alias("host"), path.alias("path"))

    def offer(labels: int, length: int) -> Column:
        """The URL's candidate of this shape, or null if it has none or the filter refuses it."""
        key = F.concat(F.substring_index("host", ".", -labels), F.lit("\n"), F.substring("path", 1, length))
        fits = (F.size(F.split("host", r"\.")) >= labels) & (F.length("path") >= length)
        return F.when(fits & (F.get(words, _block(key)).bitwiseAND(_bits(key)) == _bits(key)), key)

    passed = F.array_compact(F.array(*[offer(*shape) for shape in shapes])) if shapes else F.lit([]).cast("array<string>")
    urls = urls.withColumn("keys", passed)
    offers = urls.where(F.size("keys") > 0).withColumn("row", F.monotonically_increasing_id()).withColumn("key", F.explode("keys"))
    hits = offers.join(listed.select("key", F.concat("host", "path").alias("rule"), "verdict"), "key", "left")
    best = F.max(F.when(F.col("rule").isNotNull(), F.struct(F.length("rule").alias("size"), "rule", "verdict"))).alias("best")
    judged = hits.groupBy("row").agg(F.first("kept").alias("kept"), F.first("host").alias("host"), F.first("path").alias("path"), best)
    judged = judged.select("kept", "host", "path", "best.rule", "best.verdict")
    others = urls.where(F.size("keys") == 0).select("kept", "host", "path", F.lit(None).cast("string").alias("rule"), F.lit(None).cast("string").alias("verdict"))
    return judged.unionByName(others).select("kept.*", "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))
