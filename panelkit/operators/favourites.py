"""Dashboard favourites: event log cleaning, current state and popularity.

Users star (``add``) and unstar (``remove``) companies.  Events can be
redelivered (an exact copy of the row), arrive late and out of order, or
lack a company.  The state of a ``(user_id, code)`` pair is decided by its
event with the greatest ``event_time``, ties broken by the greater
``event_id``; arrival order never matters.

The deciding event is a ``max`` over ``struct(event_time, event_id,
action)``: an aggregate that Spark combines map-side, so a company holding a
large share of all events costs one partial row per task, and exact copies
of an event cannot change the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.functions.columns import utc_month
from panelkit.operators.ranking import number_rows

EVENT_COLUMNS = ["event_id", "user_id", "code", "action", "event_time", "received_at"]


def clean_events(events: DataFrame) -> DataFrame:
    """One row per ``event_id`` with a company; a redelivered copy is dropped."""
    return events.where(F.col("code").isNotNull()).dropDuplicates(["event_id"]).select(*EVENT_COLUMNS)


def events_without_company(events: DataFrame) -> DataFrame:
    """Events with a NULL code, set aside for review (copies dropped)."""
    return events.where(F.col("code").isNull()).dropDuplicates(["event_id"]).select(*EVENT_COLUMNS)


def deciding_events(events: DataFrame) -> DataFrame:
    """Per ``(user_id, code)``: the deciding event's time, id and action."""
    last = F.max(F.struct("event_time", "event_id", "action")).alias("last")
    return (
        events.where(F.col("code").isNotNull())
        .groupBy("user_id", "code")
        .agg(last)
        .select("user_id", "code", "last.event_time", "last.event_id", "last.action")
    )


def current_favourites(events: DataFrame) -> DataFrame:
    """Pairs whose deciding event is an ``add``; ``since`` is that event's time."""
    return (
        deciding_events(events)
        .where(F.col("action") == "add")
        .select("user_id", "code", F.col("event_time").alias("since"))
    )


def favourite_counts(favourites: DataFrame) -> DataFrame:
    """Users currently starring each company."""
    return favourites.groupBy("code").agg(F.count(F.lit(1)).alias("users"))


def favourite_popularity(favourites: DataFrame) -> DataFrame:
    """Companies by current users descending, ties by code, ranked from 1."""
    counts = favourite_counts(favourites)
    ranked = number_rows(counts, [F.desc("users"), F.asc("code")], "popularity_rank")
    return ranked.select("code", "users", "popularity_rank")


def favourite_entities(favourites: DataFrame, sizes: DataFrame) -> DataFrame:
    """Each user's favourites that have stored data, numbered in size order.

    ``sizes`` is the size ranking (one row per stored code).  A user has at
    most one row per company, so the per-user window stays small even for
    the most active users.
    """
    joined = favourites.join(sizes.select("code", "size_rank"), "code")
    w = Window.partitionBy("user_id").orderBy("size_rank")
    return joined.select("user_id", "code", F.row_number().over(w).cast("int").alias("position"), "size_rank")


def approx_reach(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct users who ever starred each company (HyperLogLog++).

    Sketches merge map-side, so the company with a tenth of all events is as
    cheap as any other; copies of an event do not change a distinct count.
    """
    adds = events.where((F.col("action") == "add") & F.col("code").isNotNull())
    return adds.groupBy("code").agg(F.approx_count_distinct("user_id", rsd).cast("bigint").alias("reach"))


#: A company with less than this share of a month's events is counted in one small sketch.
SMALL_SHARE = 0.002
#: Size of a finer sketch as a power of two, its relative error, and the error aimed at as a share of the month's events.
FINE_SKETCH, FINE_ERROR, AIM = 12, 0.0163, 0.0002


def heavy_hitters(events: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` companies with the most add events per UTC month, copies counted once.

    Distinct event ids are estimated with sketches that each task fills
    before the shuffle, so no event is shuffled.  A first pass keeps a small one for every
    company and month.  A second counts companies that can be among the
    ``k`` and hold ``SMALL_SHARE`` of their month or more.  It deals a company's
    events into parts with a sketch of 4 KB each, whose errors even out; the number of parts
    grows with the square of the company's share, up to 6,700 a month.  Either way the
    standard error of a count is at most 0.02 % of the month's events; small counts are nearly always exact.
    """
    adds = events.where((F.col("action") == "add") & F.col("code").isNotNull())
    adds = adds.select(utc_month("event_time").alias("month"), "code", "event_id")
    small = F.approx_count_distinct("event_id", 0.05).alias("adds")
    rough = adds.groupBy("month", "code").agg(F.count(F.lit(1)).alias("rows"), small)
    month = Window.partitionBy("month")
    w = month.orderBy(F.desc("adds"), F.asc("code"))
    placed = rough.withColumns({"place": F.row_number().over(w), "share": F.col("rows") / F.sum("rows").over(month)})
    kth = F.max(F.when(F.col("place") == k, F.col("adds"))).over(month)
    # With copies a company has at least as many rows as events, and small sketches are hardly ever off by a quarter.
    possible = F.col("rows") >= F.coalesce(kth, F.lit(0)) * 0.75
    listed = placed.withColumn("possible", possible).where("possible")
    parts = F.ceil(F.pow(F.col("share") * (FINE_ERROR / AIM), 2)).cast("int")
    large = listed.where(F.col("share") >= SMALL_SHARE).select("month", "code", parts.alias("parts"))
    dealt = adds.join(F.broadcast(large), ["month", "code"]).groupBy("month", "code", F.pmod(F.hash("event_id"), "parts").alias("part"))
    fine = dealt.agg(F.hll_sketch_estimate(F.hll_sketch_agg("event_id", F.lit(FINE_SKETCH))).alias("fine")).groupBy("month", "code").agg(F.sum("fine").alias("fine"))
    counts = listed.join(fine, ["month", "code"], "left").select("month", "code", F.coalesce("fine", "adds").alias("adds"))
    return (
        counts.withColumn("hit_rank", F.row_number().over(w).cast("int"))
        .where(F.col("hit_rank") <= k)
        .select("month", "hit_rank", "code", "adds")
    )
