"""Report rules on small panels built here (companies and amounts are made up)."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import duckdb

from panelkit.operators import metrics as M
from panelkit.operators import reports as R
from panelkit.plans import filing_ingest, reporting
from panelkit.sources.schemas import REVENUE_STORE
from tests import pages as P


def store(spark, rows):
    data = [(d, c, "名", "sii", Decimal(str(v)), ko, sector) for d, c, v, ko, sector in rows]
    return spark.createDataFrame(data, REVENUE_STORE)


def test_latest_attributes_are_frozen_and_null_exports_empty(spark):
    p = store(spark, [("2024-01", "1101", 10, "K", "메모리"), ("2024-02", "1101", 11, None, None)])
    row = R.dashboard_payload(M.compute_metrics(p)).collect()[0]
    assert (row["name_ko"], row["sector"]) == ("", "")


def test_sector_rules_are_ordered_and_case_sensitive(spark):
    rows = [("2024-01", c, 1, "K", s) for c, s in
            [("1001", "메모리 컨트롤러"), ("1002", "ip"), ("1003", None), ("1004", "메모리/DRAM"),
             ("1005", "화합물 반도체"), ("1006", "서버 ODM"), ("1007", "OSAT"), ("1008", "IP")]]
    got = {r["code"]: (r["sector_group"], r["group_order"]) for r in R.classify_sector(store(spark, rows)).collect()}
    assert got == {
        "1001": ("팹리스(비메모리)", 3), "1002": ("기타", 6), "1003": ("기타", 6), "1004": ("메모리", 1),
        "1005": ("파운드리", 2), "1006": ("AI서버 / EMS", 5), "1007": ("후공정(OSAT)", 4), "1008": ("팹리스(비메모리)", 3),
    }


def test_leaderboard_ties_nulls_and_stale_companies(spark):
    rows = []
    for code, first, last in [("2002", 100, 150), ("2001", 100, 150), ("2003", 100, 90)]:
        rows += [(f"2023-{m:02d}", code, first, "K", "S") for m in range(1, 13)]
        rows += [(f"2024-{m:02d}", code, last, "K", "S") for m in range(1, 13)]
    rows += [("2024-12", "2004", 5, "K", "S")]                       # one row: NULL YoY
    rows += [("2024-11", "2005", 999_999, "K", "S")]                 # stale: no row at the latest month
    m = M.compute_metrics(store(spark, rows))
    board = [(r["yoy_rank"], r["code"]) for r in R.yoy_report(m).orderBy("yoy_rank").collect()]
    assert board == [(1, "2001"), (2, "2002"), (3, "2003"), (4, "2004")]
    sizes = [(r["size_rank"], r["code"]) for r in R.rank_by_size(store(spark, rows)).orderBy("size_rank").collect()]
    assert sizes[0] == (1, "2005") and sizes[1:3] == [(2, "2001"), (3, "2002")]


def test_page_size_boundary(spark, scratch):
    core = "<html><table><tr><th>公司代號</th><th>當月營收</th></tr><tr><td>1101</td><td>5</td></tr></table>"

    def sized(n):
        body = core + " " * (n - len(core.encode()) - len("</html>")) + "</html>"
        return body.encode()

    pages = [
        dict(host_rank=1, market="sii", period=dt.date(2024, 1, 1), suffix=0, status=200, content=sized(499)),
        dict(host_rank=1, market="sii", period=dt.date(2024, 2, 1), suffix=0, status=200, content=sized(500)),
    ]
    assert [len(p["content"]) for p in pages] == [499, 500]
    P.write_pages(scratch, pages)
    got = [r["period"] for r in filing_ingest.ingest_filing_pages(spark, scratch).collect()]
    assert got == [dt.date(2024, 2, 1)]


def test_payload_metadata_with_a_fixed_clock(spark, tables):
    row = reporting.payload_metadata(spark, tables, generated_at=dt.datetime(2026, 7, 9, 15, 30, 59)).collect()
    assert len(row) == 1
    store_file = os.path.join(tables, "revenue_store.parquet")
    [(latest, companies)] = duckdb.sql(f"SELECT max(date), count(DISTINCT code) FROM '{store_file}'").fetchall()
    # 15:30 UTC is 00:30 the next day in Seoul (UTC+9); seconds are not shown.
    assert row[0].asDict() == {"generated_at": "2026-07-10 00:30 KST", "unit": "천 NTD",
                               "latest_month": latest, "companies": companies}
