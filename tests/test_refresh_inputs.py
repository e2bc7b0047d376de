"""Refresh results follow their inputs alone (all filings here are made up for the tests)."""

import os
from decimal import Decimal

from pyspark.sql import functions as F

from panelkit.functions.columns import CODE_PATTERN, MONTH_PATTERN
from panelkit.plans import refresh
from panelkit.sources import html_tables
from panelkit.streaming.refresh import refresh_store_stream
from tests import builders as B
from tests.test_api_and_refresh_rules import STORE, WATCH, pg, refresh_folder


def _found(df):
    return {(r["date"], r["code"]): r["revenue"] for r in df.collect()}


def test_stream_takes_pages_absorbed_before_their_cutoff_or_their_company_was_watched(spark, scratch):
    folder = os.path.join(scratch, "s")
    pages = [pg("sii", 6, [["1101", "台泥", "60"], ["9999", "新", "5"]])]
    refresh_folder(folder, pages, store=STORE)
    out = os.path.join(scratch, "out")
    early = _found(refresh_store_stream(spark, folder, as_of="2024-07-09", out_dir=out))
    assert ("2024-06", "1101") not in early
    # No new file lands from here on.
    due = _found(refresh_store_stream(spark, folder, as_of="2024-07-12", out_dir=out))
    assert due == early | {("2024-06", "1101"): Decimal(60)}
    B.write(folder, "watchlist", B.WATCHLIST, [*WATCH, (99, "9999", "sii", "新", None, None)])
    watched = _found(refresh_store_stream(spark, folder, as_of="2024-07-12", out_dir=out))
    assert watched == due | {("2024-06", "9999"): Decimal(5)}


def test_entity_gaps_follow_a_changed_store_and_leave_earlier_results(spark, scratch):
    folder = refresh_folder(os.path.join(scratch, "g"), [pg("sii", 5, [["2330", "台積電", "50"]])], store=STORE)
    first = refresh.refresh_store_entity_gaps(spark, folder, as_of="2024-07-15", start="2024-04")
    before = _found(first)
    B.write(folder, "revenue_store", B.STORE, [*STORE[:-1], B.store_row("2024-05", "1101", 99), B.store_row("2024-05", "7777", 7)])
    after = _found(refresh.refresh_store_entity_gaps(spark, folder, as_of="2024-07-15", start="2024-04"))
    assert after == before | {("2024-05", "1101"): Decimal(99), ("2024-05", "7777"): Decimal(7)}
    assert _found(first) == before


def test_an_empty_row_and_a_bare_less_than_sign_lose_nothing():
    page = "<table><tr><th>公司代號</th><th>備註</th></tr><tr></tr><tr><td>1101</td><td>毛利<10%且<b>成長</b></td></tr></table>"
    rows = [(head, cells) for head, rows in html_tables.page_tables(page.encode()) for _, cells in rows]
    assert rows == [(1, ["公司代號", "備註"]), (1, []), (1, ["1101", "毛利<10%且成長"])]


def test_patterns_refuse_a_final_line_break(spark):
    rows = spark.createDataFrame([("1101", "2024-05"), ("1101\n", "2024-05\n")], "code string, month string")
    found = rows.select(F.col("code").rlike(CODE_PATTERN), F.col("month").rlike(MONTH_PATTERN)).collect()
    assert [tuple(r) for r in found] == [(True, True), (False, False)]
