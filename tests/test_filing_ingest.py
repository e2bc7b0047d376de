"""Filing page ingest on hand-built pages covering every documented quirk.

All pages, companies and amounts are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pyarrow as pa
import pytest

from panelkit.plans import filing_ingest as J
from panelkit.sources import html_tables
from tests import pages as P

JAN, FEB = dt.date(2024, 1, 1), dt.date(2024, 2, 1)

# A made-up filing with every column.
FULL = ["2330", "台積電", "7,300,100", "7,000,000", "5,840,080", "4.29", "25.00", "21,900,300",
        "18,250,250", "20.00", "-"]


def _pages():
    a_rows = [
        FULL,
        ["&nbsp;0050　", "元大", "1,234"],
        ["123", "短碼", "5"],
        ["1234567", "長碼", "5"],
        ["2330", "台積電", "999"],
        ["2454", "聯發科", "-"],
        ["3008", "大立光", "1d"],
        [" 6669 ", "緯穎", "-5"],
        ["2317", " 鴻海 ", "0"],
        ["公司代號", "公司名稱", "當月營收"],
        ["合計", "", "3,500"],
    ]
    notes = "<table><tr><th>公司代號</th><th>備註</th></tr><tr><td>9999</td><td>x</td></tr></table>"
    d_rows = [
        ["5483", "中美晶", "7,000", "6,000", "5,000", "16.67", "40.00", "13,000", "9,000", "44.44", "無"],
        ["2330", "台積電", "42"],
    ]
    long_note = "<table><tr><td>備註</td></tr><tr><td>" + "本資料由各公司申報。" * 40 + "</td></tr></table>"
    return [
        dict(host_rank=1, market="sii", period=JAN, suffix=0, status=200,
             content=P.page([P.table(P.one_row_header(), a_rows, "border=1"), notes], "big5")),
        dict(host_rank=2, market="sii", period=JAN, suffix=0, status=200,
             content=P.page([P.table(P.one_row_header(), [["2330", "台積電", "111"]])])),
        dict(host_rank=1, market="otc", period=JAN, suffix=0, status=404, content=P.page(["not found"])),
        dict(host_rank=2, market="otc", period=JAN, suffix=0, status=200,
             content=P.page([P.table(P.two_row_header(), d_rows, "class='hasBorder'")])),
        dict(host_rank=1, market="sii", period=JAN, suffix=1, status=200,
             content=P.page([P.table(P.title_row_header(), [["2330", "台積電", "777"], ["8299", "群聯", "2,000"]])],
                            "big5")),
        dict(host_rank=1, market="sii", period=FEB, suffix=0, status=200,
             content=P.page(["<body>查無資料</body>"], pad=False)),
        dict(host_rank=1, market="sii", period=FEB, suffix=1, status=200, content=P.page([long_note])),
        dict(host_rank=1, market="otc", period=FEB, suffix=0, status=200,
             content=P.page([P.table(P.one_row_header(), [["合計", "", "1"], ["12", "x", "3"]])])),
        dict(host_rank=2, market="otc", period=FEB, suffix=1, status=200,
             content=P.page([P.table(P.one_row_header(), [["1111", "測試", "10"]])])),
    ]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    d = str(tmp_path_factory.mktemp("pages"))
    P.write_pages(d, _pages())
    return d


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_ingest(spark, folder):
    got = _rows(J.ingest_filing_pages(spark, folder),
                ["period", "market", "code", "name_zh", "revenue", "suffix", "host_rank"])
    assert got == sorted([
        (JAN, "sii", "2330", "台積電", Decimal("7300100.000"), 0, 1),
        (JAN, "sii", "0050", "元大", Decimal("1234.000"), 0, 1),
        (JAN, "sii", "6669", "緯穎", Decimal("-5.000"), 0, 1),
        (JAN, "sii", "2317", "鴻海", Decimal("0.000"), 0, 1),
        (JAN, "sii", "8299", "群聯", Decimal("2000.000"), 1, 1),
        (JAN, "otc", "5483", "中美晶", Decimal("7000.000"), 0, 2),
        (JAN, "otc", "2330", "台積電", Decimal("42.000"), 0, 2),
        (FEB, "otc", "1111", "測試", Decimal("10.000"), 1, 2),
    ])


def test_page_rejections(spark, folder, scratch):
    got = _rows(J.page_rejections(spark, folder, out_dir=scratch), ["market", "period", "suffix", "host_rank", "reason"])
    assert got == sorted([
        ("sii", JAN, 0, 2, "superseded"),
        ("otc", JAN, 0, 1, "status"),
        ("sii", FEB, 0, 1, "short"),
        ("sii", FEB, 1, 1, "no_table"),
        ("otc", FEB, 0, 1, "no_rows"),
    ])


def test_row_quarantine(spark, folder, scratch):
    got = _rows(J.filing_row_quarantine(spark, folder, out_dir=scratch), ["market", "code_text", "revenue_text", "reason"])
    assert got == sorted([
        ("sii", "123", "5", "bad_code"),
        ("sii", "1234567", "5", "bad_code"),
        ("sii", "2330", "999", "duplicate"),
        ("sii", "2454", "-", "bad_revenue"),
        ("sii", "3008", "1d", "bad_revenue"),
        ("sii", "公司代號", "當月營收", "bad_code"),
        ("sii", "合計", "3,500", "bad_code"),
        ("sii", "2330", "777", "duplicate"),
    ])
    clean = spark.read.parquet(scratch + "/clean")
    assert clean.count() == 8


def test_duplicates(spark, folder):
    got = _rows(J.duplicate_filings(spark, folder), ["period", "market", "code", "copies", "kept_revenue", "distinct_values"])
    assert got == [(JAN, "sii", "2330", 3, Decimal("7300100.000"), 3)]


def test_details(spark, folder):
    rows = {(r["market"], r["code"]): r for r in J.filing_details(spark, folder).collect()}
    tsmc = rows[("sii", "2330")]
    assert tsmc["rev_prev_month"] == "7,000,000" and tsmc["mom_pct"] == 4.29 and tsmc["yoy_pct"] == 25.0
    assert tsmc["cum_revenue"] == Decimal("21900300.000") and tsmc["cum_last_year"] == "18,250,250"
    assert tsmc["cum_yoy_pct"] == 20.0 and tsmc["note"] == "-"
    sas = rows[("otc", "5483")]
    assert sas["yoy_pct"] == 40.0 and sas["note"] == "無" and sas["cum_revenue"] == Decimal("13000.000")
    assert rows[("sii", "0050")]["yoy_pct"] is None


def test_mirror_report(spark, folder):
    got = _rows(J.mirror_fallback_report(spark, folder), ["period", "market", "suffix", "landed", "chosen_host_rank", "filings"])
    assert got == sorted([
        (JAN, "sii", 0, 2, 1, 4), (JAN, "sii", 1, 1, 1, 1), (JAN, "otc", 0, 2, 2, 2),
        (FEB, "sii", 0, 1, None, 0), (FEB, "sii", 1, 1, None, 0), (FEB, "otc", 0, 1, None, 0), (FEB, "otc", 1, 1, 2, 1),
    ], key=lambda r: tuple("" if v is None else str(v) for v in r))


def test_market_moves_and_counts(spark, folder):
    moves = _rows(J.market_moves(spark, folder), ["code", "market", "first_period", "last_period", "months", "overlap_months"])
    assert moves == [("2330", "otc", JAN, JAN, 1, 1), ("2330", "sii", JAN, JAN, 1, 1)]
    counts = _rows(J.monthly_filing_counts(spark, folder), ["period", "market", "companies", "prev_companies", "change"])
    assert counts == sorted([(JAN, "otc", 2, None, None), (JAN, "sii", 5, None, None), (FEB, "otc", 1, 2, -1)])


def test_table_rows_expand_spans(spark, folder):
    rows = J.filing_table_rows(spark, folder).where("market = 'otc' and host_rank = 2 and period = '2024-01-01'")
    head = [r["cells"] for r in rows.orderBy("row_idx").limit(2).collect()]
    assert head[0][:4] == ["公司代號", "公司名稱", "營業收入", "營業收入"]
    assert head[1] == ["公司代號", "公司名稱", *P.LABELS[2:10], "備註"]


def test_parsed_pages_come_back_in_bounded_batches(monkeypatch):
    """Pages split over several batches are the same pages, in order, as one batch holds."""
    rows = [[f"{1100 + i}", "甲", "1,000"] for i in range(7)]
    content = [P.page([P.table(P.one_row_header(), rows[: n + 1])]) for n in range(4)]
    pages = pa.RecordBatch.from_pydict({"path": [f"p{i}" for i in range(4)], "content": content})
    (whole,) = html_tables.expand_pages(iter([pages]))
    monkeypatch.setattr(html_tables, "ROWS_PER_BATCH", 5)
    parts = list(html_tables.expand_pages(iter([pages, pages.slice(0, 0)])))
    assert [len(p) for p in parts] == [2, 2]
    assert pa.Table.from_batches(parts).to_pylist() == whole.to_pylist()
    assert [len(p["tables"][0]["rows"]) for p in whole.to_pylist()] == [2, 3, 4, 5]


def test_first_by_host_names_and_duplicate_pages(spark, scratch):
    """The primary host's foreign issuers win over the mirror's domestic page, and names hold single spaces."""
    name = " 甲  乙<br>丙\u3000\u3000丁 戊 "
    P.write_pages(scratch, [
        dict(host_rank=2, market="sii", period=JAN, suffix=0, status=200, content=P.page([P.table(P.one_row_header(), [["1101", "鏡", "5"]])])),
        dict(host_rank=1, market="sii", period=JAN, suffix=1, status=200, content=P.page([P.table(P.one_row_header(), [["1101", name, "7"]])])),
    ])
    (row,) = J.ingest_filing_pages(spark, scratch).collect()
    assert (row.host_rank, row.suffix, row.revenue, row.name_zh) == (1, 1, Decimal("7.000"), "甲 乙 丙 丁 戊")
    assert J.filing_details(spark, scratch).first().name_zh == row.name_zh
    got = _rows(J.page_rejections(spark, scratch, out_dir=scratch + "/out"), ["host_rank", "suffix", "reason"])
    assert got == [(2, 0, "duplicate")]
    (lost,) = J.filing_row_quarantine(spark, scratch, out_dir=scratch + "/rows").collect()
    assert (lost.revenue_text, lost.reason) == ("5", "duplicate")
    assert J.duplicate_filings(spark, scratch).first().kept_revenue == Decimal("5.000")  # by suffix alone


def test_restated_revenue(spark, scratch):
    """A later filing restates the month before and the same month a year earlier, in any market."""
    def filing(market, period, *row):
        return dict(host_rank=1, market=market, period=period, suffix=0, status=200, content=P.page([P.table(P.one_row_header(), [list(row)])]))

    P.write_pages(scratch, [
        filing("sii", JAN, "1101", "甲", "100", "x", "y"), filing("otc", JAN, "1101", "甲", "101"),
        filing("sii", FEB, "1101", "甲", "200", "1,00.5", "7"), filing("sii", dt.date(2025, 1, 1), "1101", "甲", "5", "-", "-100"),
        filing("sii", dt.date(2025, 2, 1), "1101", "甲", "5", "5", "200.0"),
    ])
    cols = ["period", "market", "stated_period", "stated_market", "filed", "restated", "diff"]
    year_later = dt.date(2025, 1, 1)
    assert _rows(J.restated_revenue(spark, scratch), cols) == sorted(
        (JAN, market, stated, "sii", Decimal(filed), Decimal(value), Decimal(value) - Decimal(filed))
        for market, filed in (("sii", "100"), ("otc", "101")) for stated, value in ((FEB, "100.5"), (year_later, "-100"))
    )
