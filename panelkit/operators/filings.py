"""Landed monthly revenue pages to clean filing rows.

Steps, all in Spark except the per-page HTML expansion:

1. keep pages with HTTP status 200 and at least 500 bytes;
2. turn each page into one row that holds its HTML tables as arrays
   (``mapInArrow``);
3. resolve each table's header inside that row: the last leading ``th`` row
   when it holds the code label, else the first body row whose first cell is
   the label; tables without the code or revenue label are skipped;
4. map labels to columns, trim codes and names, parse amounts;
5. keep rows with a 4-6 digit code and a readable revenue;
6. per ``(period, market, suffix)`` keep the lowest ``host_rank`` page that
   yields rows (the mirror only fills in for a missing or empty primary);
7. per ``(period, market, code)`` keep the first row by host rank, suffix,
   table order and row order.

Steps 6 and 7 share one shuffle, by month and market, of the columns that the
caller asks for.

Row identity ``(path, table_idx, row_idx)`` is carried throughout, so the
quarantine and audit reports can say which rows were dropped and why.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pyspark import cloudpickle

from panelkit.functions.columns import CODE_PATTERN, month_text, to_amount, to_ratio, utrim
from panelkit.sources import html_tables
from panelkit.sources.html_tables import expand_pages

# The page helper is shipped to the Python workers by value, so executors do
# not need this package installed.
cloudpickle.register_pickle_by_value(html_tables)

MIN_PAGE_BYTES = 500

KEY_LABEL = "公司代號"
REVENUE_LABEL = "當月營收"

# Filing page labels and the column each maps to.
COLUMN_LABELS = {
    "公司代號": "code",
    "公司名稱": "name_zh",
    "當月營收": "revenue",
    "上月營收": "rev_prev_month",
    "去年當月營收": "rev_last_year",
    "上月比較增減(%)": "mom_pct",
    "去年同月增減(%)": "yoy_pct",
    "當月累計營收": "cum_revenue",
    "去年累計營收": "cum_last_year",
    "前期比較增減(%)": "cum_yoy_pct",
    "備註": "note",
}

PAGE_SCHEMA = (
    "path string, host_rank int, market string, period date, suffix int, "
    "tables array<struct<header_rows: int, rows: array<struct<all_th: boolean, cells: array<string>>>>>"
)

PAGE_KEY = ["period", "market", "suffix"]
ROW_ID = ["path", "table_idx", "row_idx"]


def pages_in_months(pages: DataFrame, months: DataFrame) -> DataFrame:
    """Pages whose period is one of ``months`` (a ``date`` column of ``YYYY-MM`` text).

    Host choice and dedupe never look across months, so ingesting only these
    pages gives exactly those months' rows of a full ingest.  The filter runs
    before the Python parsing step, which Catalyst cannot push filters through.
    """
    wanted = months.select(F.col("date").alias("_month")).distinct()
    return pages.join(wanted, month_text(pages["period"]) == wanted["_month"], "left_semi")


def usable_pages(pages: DataFrame) -> DataFrame:
    """Pages fetched with status 200 and at least :data:`MIN_PAGE_BYTES` bytes."""
    return pages.where((F.col("status") == 200) & (F.octet_length("content") >= MIN_PAGE_BYTES))


def page_tables(pages: DataFrame) -> DataFrame:
    """The usable pages, each with its HTML tables as arrays of text cells.

    Filters run before the Python step, so rejected pages are never
    shipped to Python.  Pages are parsed where the scan reads them.
    """
    cols = ["path", "host_rank", "market", "period", "suffix", "content"]
    return usable_pages(pages).select(*cols).mapInArrow(expand_pages, PAGE_SCHEMA)


def _headed(table: Column) -> Column:
    """The table with ``labels``, the trimmed cells of its header, and ``body_start``, the row below it."""

    def labels(row: Column) -> Column:
        return F.transform(row["cells"], lambda c: utrim(c))

    lead = table["header_rows"]
    head = labels(F.get(table["rows"], lead - 1))
    # Without a header of th cells, the first row that starts with the label is the header.
    hits = F.transform(table["rows"], lambda r, i: F.when((i >= lead) & (utrim(F.get(r["cells"], 0)) == KEY_LABEL), i))
    hit = F.array_min(hits)
    found = F.coalesce(F.array_contains(head, KEY_LABEL), F.lit(False))
    return F.struct(
        lead.alias("header_rows"), table["rows"].alias("rows"),
        F.when(found, head).otherwise(labels(F.get(table["rows"], hit))).alias("labels"),
        F.when(found, lead).otherwise(hit + 1).alias("body_start"),
    )


def _positions(labels: Column) -> Column:
    """Where each known label stands among a header's labels; null if it is missing."""
    places = {name: F.array_position(labels, F.lit(label)).cast("int") - 1 for label, name in COLUMN_LABELS.items()}
    return F.struct(*[F.when(place >= 0, place).alias(name) for name, place in places.items()])


PAGE_COLUMNS = ["path", "host_rank", "market", "period", "suffix"]


def table_rows(pages: DataFrame) -> DataFrame:
    """Every HTML table row of the usable pages, as text cells, with facts about its table's header.

    ``at`` holds the cell number of each known column, ``qualifies`` says whether the header holds both the
    code and the revenue label, and ``body_start`` is the first row below it.
    """
    tables = page_tables(pages).select(*PAGE_COLUMNS, F.posexplode("tables").alias("table_idx", "t"))
    tables = tables.select(*PAGE_COLUMNS, "table_idx", _headed(F.col("t")).alias("t"))
    tables = tables.select(*PAGE_COLUMNS, "table_idx", "t.header_rows", "t.rows", "t.body_start", _positions(F.col("t.labels")).alias("at"))
    both = F.col("at.code").isNotNull() & F.col("at.revenue").isNotNull()
    rows = tables.select(*PAGE_COLUMNS, "table_idx", "header_rows", "body_start", "at", both.alias("qualifies"), F.posexplode("rows").alias("row_idx", "r"))
    return rows.select("*", "r.all_th", "r.cells").drop("r")


def _cell(name: str) -> Column:
    return F.get(F.col("cells"), F.col("at")[name])


def is_body() -> Column:
    """The row lies below the header of a table with both key labels."""
    return F.col("qualifies") & (F.col("row_idx") >= F.col("body_start"))


def body_rows(rows: DataFrame) -> DataFrame:
    """Body rows of qualifying tables with one raw text column per known label."""
    texts = [_cell(name).alias(f"{name}_text") for name in COLUMN_LABELS.values()]
    return rows.where(is_body()).select(*PAGE_COLUMNS, "table_idx", "row_idx", *texts)


def clean_rows(body: DataFrame) -> DataFrame:
    """Add trimmed ``code``/``name_zh``, parsed ``revenue`` and the ``valid`` flag."""
    code = utrim("code_text")
    revenue = to_amount("revenue_text")
    return body.withColumns(
        {
            "code": code,
            "name_zh": F.regexp_replace(utrim("name_zh_text"), r"(?U)\s{2,}|\R", " "),
            "revenue": revenue,
            "code_ok": F.coalesce(code.rlike(CODE_PATTERN), F.lit(False)),
        }
    ).withColumn("valid", F.col("code_ok") & F.col("revenue").isNotNull())


def on_chosen_pages(rows: DataFrame) -> DataFrame:
    """Rows of the lowest host rank whose page gave valid rows, per ``(period, market, suffix)``.

    Rows are dealt out by month and market, which also serves the choice
    among a company's filings, so both need one shuffle.  A month and market
    hold at most a few rows for each company.
    """
    key = Window.partitionBy(*PAGE_KEY)
    chosen = F.min(F.when(F.col("valid"), F.col("host_rank"))).over(key)
    dealt = rows.repartition("period", "market").withColumn("chosen_host_rank", chosen)
    return dealt.where(F.col("host_rank") == F.col("chosen_host_rank"))


#: The first of several filings of a company for a month and market counts.
FIRST = ["host_rank", "suffix", "table_idx", "row_idx"]


def first_filings(chosen: DataFrame, details: bool = True) -> DataFrame:
    """Per ``(period, market, code)`` the first valid row by host rank, suffix, table and row order.

    Without ``details`` only name, revenue and origin are kept.
    """
    keep = ["path", "table_idx", "row_idx", "name_zh", "revenue", "suffix", "host_rank"]
    keep += [f"{n}_text" for n in COLUMN_LABELS.values()] if details else []
    first = F.min_by(F.struct(*keep), F.struct(*FIRST)).alias("f")
    return chosen.where("valid").groupBy("period", "market", "code").agg(first).select("period", "market", "code", "f.*")


def filing_rows(pages: DataFrame) -> DataFrame:
    """Cleaned body rows of every page (before host choice and dedupe)."""
    return clean_rows(body_rows(table_rows(pages)))


def ingest_pages(pages: DataFrame, details: bool = False) -> DataFrame:
    """One filing per ``(period, market, code)`` from the preferred host; with ``details``, all its reported columns."""
    return first_filings(on_chosen_pages(filing_rows(pages).where("valid")), details)


INGEST_COLUMNS = ["period", "market", "code", "name_zh", "revenue", "suffix", "host_rank"]


def filing_details(filings: DataFrame, *more: str) -> DataFrame:
    """Every reported column of the chosen rows, typed, and the columns named in ``more``."""
    return filings.select(
        "period", "market", "code", "name_zh", "revenue",
        utrim("rev_prev_month_text").alias("rev_prev_month"),
        utrim("rev_last_year_text").alias("rev_last_year"),
        to_ratio("mom_pct_text").alias("mom_pct"),
        to_ratio("yoy_pct_text").alias("yoy_pct"),
        to_amount("cum_revenue_text").alias("cum_revenue"),
        utrim("cum_last_year_text").alias("cum_last_year"),
        to_ratio("cum_yoy_pct_text").alias("cum_yoy_pct"),
        utrim("note_text").alias("note"),
        *more,
    )


def checked_rows(pages: DataFrame) -> DataFrame:
    """Every table row of the usable pages with header facts and cleaning results.

    Adds ``qualifies`` (the table has both key labels), ``is_body`` (below
    the header of a qualifying table) and, for body rows, the cleaned
    ``code``/``revenue`` and ``valid``.
    """
    rows = table_rows(pages).withColumn("is_body", is_body())
    texts = [F.when(F.col("is_body"), _cell(name)).alias(f"{name}_text") for name in COLUMN_LABELS.values()]
    rows = rows.select(*PAGE_COLUMNS, "table_idx", "row_idx", "qualifies", F.coalesce("is_body", F.lit(False)).alias("is_body"), *texts)
    return clean_rows(rows).withColumn("valid", F.col("is_body") & F.col("valid"))


def page_flags(checked: DataFrame) -> DataFrame:
    """Per landed page: whether it has a qualifying table and whether it gave valid rows."""
    return checked.groupBy("path").agg(
        F.max("qualifies").alias("has_table"), F.max("valid").alias("has_rows")
    )


def page_rejections(pages: DataFrame, checked: DataFrame) -> DataFrame:
    """Landed pages that contribute no filing rows, with the first reason that applies.

    ``checked`` must be materialised: pages are judged by their own rows and by
    the filings that win over all pages.
    """
    flags = page_flags(checked)
    winners = first_filings(on_chosen_pages(checked.where("valid")), details=False)
    df = pages.select("path", "host_rank", "market", "period", "suffix", "status", F.octet_length("content").alias("n"))
    df = df.join(flags, "path", "left").join(winners.select("path", F.lit(True).alias("wins")).distinct(), "path", "left")
    has_rows = F.coalesce("has_rows", F.lit(False))
    key = Window.partitionBy(*PAGE_KEY)
    df = df.withColumn("chosen", F.min(F.when(has_rows, F.col("host_rank"))).over(key))
    reason = (
        F.when(F.col("status") != 200, F.lit("status"))
        .when(F.col("n") < MIN_PAGE_BYTES, F.lit("short"))
        .when(~F.coalesce("has_table", F.lit(False)), F.lit("no_table"))
        .when(~has_rows, F.lit("no_rows"))
        .when(F.col("host_rank") > F.col("chosen"), F.lit("superseded"))
        .when(F.col("wins").isNull(), F.lit("duplicate"))
    )
    return (
        df.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("path", "host_rank", "market", "period", "suffix", "status", "reason")
    )


def row_quarantine(chosen_body: DataFrame) -> DataFrame:
    """Body rows on chosen pages that ingest drops, with the reason.

    ``chosen_body`` must be materialised (it is joined with its own
    per-company winners).  Winners come from a ``min_by`` aggregate, which
    combines map-side even when one company is filed many times.
    """
    winners = (
        chosen_body.where("valid")
        .groupBy("period", "market", "code")
        .agg(F.min_by(F.struct(*ROW_ID), F.struct(*FIRST)).alias("w"))
        .select("period", "market", "code", F.col("w.path").alias("w_path"),
                F.col("w.table_idx").alias("w_table"), F.col("w.row_idx").alias("w_row"))
    )
    df = chosen_body.join(winners, ["period", "market", "code"], "left")
    is_winner = (
        (F.col("path") == F.col("w_path")) & (F.col("table_idx") == F.col("w_table")) & (F.col("row_idx") == F.col("w_row"))
    )
    reason = (
        F.when(~F.col("code_ok"), F.lit("bad_code"))
        .when(F.col("revenue").isNull(), F.lit("bad_revenue"))
        .when(~F.coalesce(is_winner, F.lit(False)), F.lit("duplicate"))
    )
    return (
        df.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("path", "period", "market", F.col("code").alias("code_text"), "revenue_text", "reason")
    )


def duplicate_filings(chosen_body: DataFrame) -> DataFrame:
    """Companies filed more than once for a month and market, with the first figure by suffix, table and row."""
    return (
        chosen_body.where("valid")
        .groupBy("period", "market", "code")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min_by("revenue", F.struct("suffix", "table_idx", "row_idx")).alias("kept_revenue"),
            F.count_distinct("revenue").alias("distinct_values"),
        )
        .where(F.col("copies") >= 2)
    )


def mirror_fallback(pages: DataFrame, checked: DataFrame, filings: DataFrame) -> DataFrame:
    """Per ``(period, market, suffix)``: pages landed, chosen host and filings supplied."""
    landed = pages.groupBy(*PAGE_KEY).agg(F.count(F.lit(1)).alias("landed"))
    chosen = checked.where("valid").groupBy(*PAGE_KEY).agg(F.min("host_rank").alias("chosen_host_rank"))
    counts = filings.groupBy(*PAGE_KEY).agg(F.count(F.lit(1)).alias("filings"))
    return (
        landed.join(chosen, PAGE_KEY, "left")
        .join(counts, PAGE_KEY, "left")
        .select(*PAGE_KEY, "landed", "chosen_host_rank", F.coalesce("filings", F.lit(0)).alias("filings"))
    )


def market_moves(filings: DataFrame) -> DataFrame:
    """Codes filed on pages of more than one market, with their months in each."""
    per_month = Window.partitionBy("code", "period")
    df = filings.select("code", "market", "period").withColumn("n_markets", F.count(F.lit(1)).over(per_month))
    agg = df.groupBy("code", "market").agg(
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
        F.count(F.lit(1)).alias("months"),
        F.count(F.when(F.col("n_markets") > 1, True)).alias("overlap_months"),
    )
    spread = F.count(F.lit(1)).over(Window.partitionBy("code"))
    return agg.withColumn("_m", spread).where(F.col("_m") >= 2).drop("_m")


def monthly_counts(filings: DataFrame) -> DataFrame:
    """Companies filed per month and market, with the change from the previous month."""
    counts = filings.groupBy("period", "market").agg(F.count_distinct("code").alias("companies"))
    mi = F.year("period") * 12 + F.month("period")
    prev_w = Window.partitionBy("market").orderBy("_mi").rangeBetween(-1, -1)
    return (
        counts.withColumn("_mi", mi)
        .withColumn("prev_companies", F.max("companies").over(prev_w))
        .select("period", "market", "companies", "prev_companies",
                (F.col("companies") - F.col("prev_companies")).alias("change"))
    )


def stated_figures(details: DataFrame) -> DataFrame:
    """Earlier revenue that filings state: ``(code, period, stated_period, stated_market, restated)``.

    ``details`` are filings as :func:`filing_details` gives them.  Each states
    the revenue of the month before and of the same month a year earlier;
    figures that are no plain number are left out.
    """
    def of(months: int, text: str) -> Column:
        return F.struct(F.add_months("period", -months).alias("period"), to_amount(text).alias("restated"))

    stated = details.select(
        "code", F.col("period").alias("stated_period"), F.col("market").alias("stated_market"),
        F.explode(F.array(of(1, "rev_prev_month"), of(12, "rev_last_year"))).alias("s"),
    )
    return stated.select("code", "s.period", "stated_period", "stated_market", "s.restated").where(F.col("restated").isNotNull())


def restated_revenue(details: DataFrame) -> DataFrame:
    """Filed revenue that a later filing of the same company states differently, one row per pair of filings.

    ``details`` must be materialised: it is joined with itself.
    """
    filed = details.select("code", "period", "market", F.col("revenue").alias("filed"))
    pairs = filed.join(stated_figures(details), ["code", "period"]).where(F.col("filed") != F.col("restated"))
    diff = (F.col("restated") - F.col("filed")).cast("decimal(20,3)").alias("diff")
    return pairs.select("code", "period", "market", "stated_period", "stated_market", "filed", "restated", diff)
