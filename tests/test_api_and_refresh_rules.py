"""Rules of API ingest and of the refresh runs, on small tables built here."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest

from panelkit.plans import refresh
from panelkit.plans.refresh import NoDataError
from tests import builders as B
from tests import pages as P

WATCH = [
    (1, "1101", "sii", "台泥", "TaiCem", "시멘트"),
    (2, "2330", "sii", "台積電", "TSMC", "파운드리"),
    (3, "2330", "otc", "台積電", "TSMC", "파운드리 "),
]


def api_folder(root, records_by_response, extra=()):
    rows = [B.api_row(i + 1, "x", B.api_body(recs), hours=h) for i, (recs, h) in enumerate(records_by_response)]
    rows += list(extra)
    B.write(root, "api_responses", B.API, rows)
    B.write(root, "watchlist", B.WATCHLIST, WATCH)
    return root


def refresh_folder(root, pages, api_records=(), store=None):
    B.write(root, "watchlist", B.WATCHLIST, WATCH)
    if store is not None:
        B.write(root, "revenue_store", B.STORE, store)
    P.write_pages(root, pages)
    B.write(root, "api_responses", B.API, [B.api_row(1, "x", B.api_body(list(api_records)))])
    return root


def pg(market, month, rows, host=1):
    import datetime as dt
    return dict(host_rank=host, market=market, period=dt.date(2024, month, 1), suffix=0, status=200,
                content=P.page([P.table(P.one_row_header(), rows)]))


STORE = [B.store_row("2024-04", "1101", 10), B.store_row("2024-04", "2330", 20), B.store_row("2024-05", "1101", 11)]


def run(spark, folder, job=refresh.refresh_store_batch, **kw):
    out = os.path.join(folder, "out")
    return sorted(tuple(r) for r in job(spark, folder, as_of="2024-07-15", start="2024-04", out_dir=out, **kw).collect())


def test_batch_fills_missing_months_only(spark, scratch):
    pages = [pg("sii", 5, [["2330", "台積電", "50"]]), pg("sii", 6, [["1101", "台泥", "60"], ["9999", "外", "1"]]),
             pg("otc", 6, [["1101", "台泥", "61"]])]
    f = refresh_folder(os.path.join(scratch, "r1"), pages, store=STORE)
    got = run(spark, f)
    new = [r for r in got if r[0] == "2024-06"]
    # 2024-05 is complete once any company has it, so the late 2330 row is not taken;
    # on two markets the otc row wins; the unwatched code stays out.
    assert new == [("2024-06", "1101", "台泥", "otc", Decimal("61.000"), "TaiCem", "시멘트")]
    assert len(got) == len(STORE) + 1
    assert run(spark, f) == got


def test_entity_gaps_fill_late_filers(spark, scratch):
    pages = [pg("sii", 5, [["2330", "台積電", "50"]])]
    api = [("2330", 2024, 6, 70), ("1101", 2024, 6, 66)]
    f = refresh_folder(os.path.join(scratch, "r2"), pages, api, store=STORE)
    got = run(spark, f, job=refresh.refresh_store_entity_gaps)
    added = {(r[0], r[1]): (r[3], r[4]) for r in got if (r[0], r[1]) not in {(s[0], s[1]) for s in STORE}}
    assert added == {("2024-05", "2330"): ("sii", Decimal("50.000")),
                     ("2024-06", "2330"): ("otc", Decimal("70.000")),
                     ("2024-06", "1101"): ("sii", Decimal("66.000"))}


def test_auto_source_falls_back_only_without_watched_page_rows(spark, scratch):
    api = [("1101", 2024, 6, 99)]
    with_pages = refresh_folder(os.path.join(scratch, "r3"), [pg("sii", 6, [["2330", "台積電", "5"]])], api, store=STORE)
    assert [r[1] for r in run(spark, with_pages) if r[0] == "2024-06"] == ["2330"]
    unwatched = refresh_folder(os.path.join(scratch, "r4"), [pg("sii", 6, [["9999", "外", "5"]])], api, store=STORE)
    assert [(r[1], r[4]) for r in run(spark, unwatched) if r[0] == "2024-06"] == [("1101", Decimal("99.000"))]
    forced = refresh_folder(os.path.join(scratch, "r5"), [pg("sii", 6, [["2330", "台積電", "5"]])], api, store=STORE)
    assert [r[1] for r in run(spark, forced, source="api") if r[0] == "2024-06"] == ["1101"]


def test_all_companies_keeps_unwatched_codes(spark, scratch):
    f = refresh_folder(os.path.join(scratch, "r6"), [pg("sii", 6, [["9999", "外", "5"]])], store=STORE)
    got = run(spark, f, job=refresh.refresh_store_all_companies)
    assert [r for r in got if r[0] == "2024-06"] == [("2024-06", "9999", "外", "sii", Decimal("5.000"), None, None)]


def test_missing_store_counts_as_empty_and_no_data_is_an_error(spark, scratch):
    f = refresh_folder(os.path.join(scratch, "r7"), [pg("sii", 6, [["1101", "台泥", "5"]])])
    assert [r[:2] for r in run(spark, f)] == [("2024-06", "1101")]
    empty = refresh_folder(os.path.join(scratch, "r8"), [pg("sii", 6, [["9999", "外", "5"]])])
    with pytest.raises(NoDataError):
        run(spark, empty, source="pages")


def test_no_targets_leaves_store_unchanged(spark, scratch):
    full = [B.store_row(f"2024-{m:02d}", "1101", m) for m in (4, 5, 6)]
    f = refresh_folder(os.path.join(scratch, "r9"), [pg("sii", 6, [["1101", "台泥", "5"]])], [("1101", 2024, 6, 1)], full)
    assert run(spark, f) == sorted(full)


def test_month_filter_before_parsing_changes_no_row(spark, tables):
    """Parsing only the target months gives exactly those months' rows of a full parse."""
    months = spark.createDataFrame([("2020-08",), ("2023-02",), ("2026-05",), ("1999-01",)], "date string")
    full = refresh.page_rows(spark, tables).join(months, "date", "left_semi")
    narrowed = refresh.page_rows(spark, tables, months)
    assert narrowed.count() > 0
    assert sorted(map(tuple, narrowed.collect())) == sorted(map(tuple, full.collect()))
