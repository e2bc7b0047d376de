"""Report tables derived from the panel and its metrics.

These back the console growth report and the dashboard: latest-month
leaderboard, KPI cards, freshness flags, the 24-month table, size order,
sector groups, chart slices, display units and the seasonality matrix.
Per-company "latest row" values use ``max_by`` aggregates, which combine
map-side before the shuffle; table-wide values (the latest month) are scalar
subqueries, evaluated once and pushed into the scans as literals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.functions.columns import growth as growth_of
from panelkit.functions.columns import month_index
from panelkit.functions.sectors import group_order, sector_group
from panelkit.operators.ranking import number_rows, number_within

# Display units of the dashboard: divisor of the stored thousands of NTD.
UNITS = {"b": 1e6, "e": 1e5, "k": 1.0}

# Sidebar heading of a user's favourites.
FAVOURITES_GROUP = "★ 즐겨찾기"

# Shown for a missing growth value (an en dash).
NO_VALUE = "–"


def latest_value(panel: DataFrame, column: str = "date") -> Column:
    """The table-wide greatest ``column`` as a scalar subquery."""
    return panel.select(F.max(column)).scalar()


def latest_rows(panel: DataFrame, columns: list[str]) -> DataFrame:
    """Each code's own latest row (greatest ``date``), restricted to ``columns``."""
    cols = [c for c in columns if c not in ("code",)]
    last = F.max_by(F.struct(*cols), "date").alias("last")
    return panel.groupBy("code").agg(last).select("code", "last.*")


def latest_snapshot(metrics: DataFrame) -> DataFrame:
    """Rows at the table's latest month; companies that have not filed it drop out."""
    return metrics.where(F.col("date") == latest_value(metrics))


def yoy_report(metrics: DataFrame) -> DataFrame:
    """Latest-month leaderboard by YoY (NULL last, ties by code), with label and revenue in billions."""
    snap = latest_snapshot(metrics).select(
        "code",
        F.concat(F.coalesce("name_ko", F.lit("")), F.lit("("), "code", F.lit(")")).alias("label"),
        "yoy",
        "mom",
        (F.col("revenue").cast("double") / F.lit(1e6)).alias("revenue_billions"),
        "record",
    )
    ranked = number_rows(snap, [F.desc_nulls_last("yoy"), F.asc("code")], "yoy_rank")
    return ranked.select("yoy_rank", "code", "label", "yoy", "mom", "revenue_billions", "record")


def kpi_summary(metrics: DataFrame) -> DataFrame:
    """KPI card values from each code's own latest row."""
    cols = ["date", "revenue", "yoy", "mom", "cum_yoy", "ttm", "ttm_yoy", "record"]
    return latest_rows(metrics, cols).select("code", *cols)


def freshness_flags(metrics: DataFrame) -> DataFrame:
    """Whether each code has filed the table's latest month, with its last YoY."""
    last = latest_rows(metrics, ["date", "yoy"])
    return last.select(
        "code",
        F.col("date").alias("last_date"),
        (F.col("date") == latest_value(metrics)).alias("is_latest"),
        F.col("yoy").alias("last_yoy"),
    )


def recent_periods(metrics: DataFrame, n: int = 24) -> DataFrame:
    """Each code's ``n`` latest rows, newest first (planned as a per-code top-k)."""
    w = Window.partitionBy("code").orderBy(F.desc("date"))
    return (
        metrics.withColumn("position", F.row_number().over(w))
        .where(F.col("position") <= n)
        .select("code", F.col("position").cast("int"), "date", "revenue", "yoy", "mom", "cum_yoy", "ttm", "record")
    )


def rank_by_size(panel: DataFrame) -> DataFrame:
    """Codes by their own latest revenue, rounded half-even, descending; ties by code."""
    last = latest_rows(panel, ["date", "revenue"]).select(
        "code",
        F.col("date").alias("last_date"),
        F.bround("revenue", 0).cast("bigint").alias("last_revenue"),
    )
    ranked = number_rows(last, [F.desc("last_revenue"), F.asc("code")], "size_rank")
    return ranked.select("code", "last_date", "last_revenue", "size_rank")


def classify_sector(panel: DataFrame) -> DataFrame:
    """Display group of each code's latest stored sector."""
    last = latest_rows(panel, ["sector"])
    return last.select(
        "code",
        "sector",
        sector_group("sector").alias("sector_group"),
        group_order("sector").cast("int").alias("group_order"),
    )


def sector_groups(panel: DataFrame) -> DataFrame:
    """Sidebar: codes per group in group order, largest first within a group.

    There are only six groups and one may hold most companies, so positions
    are numbered with :func:`number_within` rather than a window per group.
    """
    groups = classify_sector(panel).join(rank_by_size(panel).select("code", "size_rank"), "code")
    numbered = number_within(groups, ["group_order"], [F.asc("size_rank")], "position")
    sizes = groups.groupBy("group_order").agg(F.count(F.lit(1)).alias("group_size"))
    # At most one row per display group: a bounded broadcast.
    return numbered.join(F.broadcast(sizes), "group_order").select(
        "sector_group", F.col("group_order").cast("int"), "code", "position", "group_size"
    )


def slice_series(metrics: DataFrame, codes: list[str] | None = None, start: str = "2024-01") -> DataFrame:
    """Chart slice: rows from ``start`` on; a code with nothing that late keeps its whole history.

    Metrics must already be computed on full histories.
    """
    df = metrics if codes is None else metrics.where(F.col("code").isin(list(codes)))
    last = F.max("date").over(Window.partitionBy("code"))
    return (
        df.withColumn("_last", last)
        .where((F.col("date") >= start) | (F.col("_last") < start))
        .select("code", "date", "revenue", "yoy", "ma3", "record")
    )


def rescale_units(metrics: DataFrame, unit: str = "b") -> DataFrame:
    """Revenue and its 3-month mean in the display unit, as unrounded doubles."""
    if unit not in UNITS:
        raise ValueError(f"unit must be one of {sorted(UNITS)}, not {unit!r}")
    div = F.lit(UNITS[unit])
    return metrics.select(
        "code",
        "date",
        (F.col("revenue").cast("double") / div).alias("revenue_scaled"),
        (F.col("ma3").cast("double") / div).alias("ma3_scaled"),
    )


def signed_percent(v: str | Column) -> Column:
    """Dashboard percentage text: ``+`` above zero, one decimal, ``%``; a dash for NULL."""
    v = F.col(v) if isinstance(v, str) else v
    text = F.concat(F.when(v > 0, F.lit("+")).otherwise(F.lit("")), F.format_string("%.1f", v), F.lit("%"))
    return F.when(v.isNull(), F.lit(NO_VALUE)).otherwise(text)


def report_columns(metrics: DataFrame) -> DataFrame:
    """Display name, label, ticker, growth direction and signed growth text per code."""
    last = latest_rows(metrics, ["name_ko", "name_zh", "market", "yoy"])
    display = F.coalesce(F.nullif("name_ko", F.lit("")), "name_zh", F.lit(""))
    yoy = F.col("yoy")
    return last.select(
        "code",
        display.alias("display_name"),
        F.concat(display, F.lit("("), "code", F.lit(")")).alias("label"),
        F.concat("code", F.when(F.col("market") == "sii", F.lit(".TW")).otherwise(F.lit(".TWO"))).alias("ticker"),
        F.when(yoy >= 0, F.lit("up")).when(yoy < 0, F.lit("down")).alias("direction"),
        signed_percent(yoy).alias("yoy_text"),
    )


def seasonality_matrix(panel: DataFrame) -> DataFrame:
    """Revenue by code and year, one column per calendar month (NULL when absent)."""
    parts = panel.select(
        "code",
        (F.substring("date", 1, 4)).try_cast("int").alias("year"),
        (F.substring("date", 6, 2)).try_cast("int").alias("month"),
        "revenue",
    )
    wide = parts.groupBy("code", "year").pivot("month", list(range(1, 13))).agg(F.max("revenue"))
    return wide.select("code", "year", *[F.col(str(m)).alias(f"m{m:02d}") for m in range(1, 13)])


def available_years(panel: DataFrame) -> DataFrame:
    """Distinct calendar years per code."""
    return panel.select("code", (F.substring("date", 1, 4)).try_cast("int").alias("year")).distinct()


def panel_summary(panel: DataFrame) -> DataFrame:
    """Rows, distinct codes, first and last month of the panel (one row)."""
    return panel.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("code").alias("codes"),
        F.min("date").alias("first_month"),
        F.max("date").alias("last_month"),
    )


def entity_series(metrics: DataFrame, latest: list[str] | None = None) -> DataFrame:
    """Dashboard series: per code, month-ordered metric arrays, rounded as published.

    ``latest`` names columns to take from each code's latest row in the same
    aggregation, so the rows are grouped once.

    Amounts are rounded half-even to whole numbers and percentages to one
    decimal.  Rows are collected as one struct each and sorted by date, so
    the arrays stay aligned across NULLs.  A series holds one element per
    stored month of one company.
    """
    item = F.struct(
        F.col("date").alias("d"),
        F.bround("revenue", 0).cast("bigint").alias("revenue"),
        F.bround("yoy", 1).alias("yoy"),
        F.bround("mom", 1).alias("mom"),
        F.bround("ma3", 0).cast("bigint").alias("ma3"),
        F.bround("ttm", 0).cast("bigint").alias("ttm"),
        F.bround("cum_yoy", 1).alias("cum_yoy"),
        F.col("record").alias("record"),
    )
    latest = latest or []
    aggs = [F.array_sort(F.collect_list(item)).alias("s")]
    if latest:
        aggs.append(F.max_by(F.struct(*latest), "date").alias("last"))
    series = metrics.groupBy("code").agg(*aggs)
    fields = ["revenue", "yoy", "mom", "ma3", "ttm", "cum_yoy", "record"]

    def field(name: str):
        return lambda x: x[name]

    return series.select(
        "code",
        *[F.col("last")[c].alias(c) for c in latest],
        F.transform("s", field("d")).alias("dates"),
        *[F.transform("s", field(f)).alias(f) for f in fields],
    )


def dashboard_payload(metrics: DataFrame) -> DataFrame:
    """Per company: latest attributes (NULL as empty text), metric arrays and size rank."""
    attrs = ["name_ko", "name_zh", "market", "sector"]
    sizes = rank_by_size(metrics).select("code", "size_rank")
    series = entity_series(metrics, latest=attrs)
    return series.join(sizes, "code").select(
        "code", *[F.coalesce(c, F.lit("")).alias(c) for c in attrs], "dates", "revenue", "yoy", "mom", "ma3",
        "ttm", "cum_yoy", "record", "size_rank",
    )


def payload_metadata(metrics: DataFrame, generated_at) -> DataFrame:
    """One row: generation time in Seoul, unit label, latest month and company count.

    ``generated_at`` is a naive UTC ``datetime``; the clock is always an argument.
    """
    utc = F.lit(generated_at.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    seoul = F.convert_timezone(F.lit("UTC"), F.lit("Asia/Seoul"), utc)
    return metrics.agg(F.max("date").alias("latest_month"), F.count_distinct("code").alias("companies")).select(
        F.concat(F.date_format(seoul, "yyyy-MM-dd HH:mm"), F.lit(" KST")).alias("generated_at"),
        F.lit("천 NTD").alias("unit"),
        "latest_month",
        "companies",
    )


def record_highs(metrics: DataFrame) -> DataFrame:
    """Companies whose latest-month revenue is a record, with the high they matched or beat.

    ``previous_high`` is the greatest earlier stored revenue of the company
    and ``previous_high_date`` its latest month; both are NULL for a company's
    first row.  ``margin_pct`` is the growth over the previous high.
    """
    earlier = Window.partitionBy("code").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    best = F.max(F.struct(F.col("revenue").alias("r"), F.col("date").alias("d"))).over(earlier)
    df = metrics.withColumn("_prev", best)
    snap = df.where((F.col("date") == latest_value(metrics)) & F.col("record"))
    return snap.select(
        "code",
        "date",
        "revenue",
        F.col("_prev.r").alias("previous_high"),
        F.col("_prev.d").alias("previous_high_date"),
        growth_of("revenue", "_prev.r").alias("margin_pct"),
    )


def sidebar(metrics: DataFrame, favourites: DataFrame) -> DataFrame:
    """The dashboard's company list: each user's favourites first, then the sector groups, which all users share.

    ``favourites`` has ``user_id`` and ``code``.  A favourite also stays in
    its sector group, and favourites without stored data are left out.
    """
    last = latest_rows(metrics, ["date", "yoy", "name_ko", "name_zh"])
    facts = last.select(
        "code",
        F.coalesce(F.nullif("name_ko", F.lit("")), "name_zh").alias("name"),
        (F.col("date") == latest_value(metrics)).alias("is_latest"),
        F.col("yoy").alias("last_yoy"),
    )
    # A user has at most one row for each company, so these windows stay small.
    user = Window.partitionBy("user_id")
    starred = favourites.join(rank_by_size(metrics).select("code", "size_rank"), "code").select(
        "user_id", F.lit(FAVOURITES_GROUP).alias("sector_group"), F.lit(0).alias("group_order"),
        F.row_number().over(user.orderBy("size_rank")).alias("position"), "code", F.count("code").over(user).alias("group_size"),
    )
    shared = sector_groups(metrics).select(
        F.lit(None).cast("long").alias("user_id"), "sector_group", "group_order", F.col("position").cast("int"), "code", "group_size"
    )
    return starred.union(shared).join(facts, "code").select(
        "user_id", "sector_group", "group_order", "position", "code", "group_size", "name", "is_latest", "last_yoy"
    )


def sector_growth(panel: DataFrame) -> DataFrame:
    """Monthly revenue of each sector group, and its growth over the companies that have both months.

    A company counts in all months for the group of its latest sector.
    ``matched`` is the number of companies with a row a year earlier; others
    don't affect ``yoy``.
    """
    groups = classify_sector(panel).select("code", "sector_group")
    year_before = Window.partitionBy("code").orderBy(month_index("date")).rangeBetween(-12, -12)
    rows = panel.select("code", "date", "revenue", F.max("revenue").over(year_before).alias("before")).join(groups, "code")
    matched = F.when(F.col("before").isNotNull(), F.col("revenue"))
    return rows.groupBy("sector_group", "date").agg(
        F.count(F.lit(1)).alias("companies"), F.sum("revenue").alias("revenue"), F.count("before").alias("matched"),
        growth_of(F.sum(matched), F.sum("before")).alias("yoy"),
    )
