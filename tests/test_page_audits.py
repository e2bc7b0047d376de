"""Audits of filing pages against store, API and expected files, on hand-worked rows (all made up)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from panelkit.plans import filing_ingest as J
from tests import builders as B
from tests import pages as P

JAN, FEB = dt.date(2024, 1, 1), dt.date(2024, 2, 1)


def filing(market, period, *rows, host_rank=1):
    return dict(host_rank=host_rank, market=market, period=period, suffix=0, status=200, content=P.page([P.table(P.one_row_header(), list(rows))]))


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    root = str(tmp_path_factory.mktemp("audits"))
    P.write_pages(root, [
        filing("sii", JAN, ["1101", "甲", "100", "-", "-", "-", "25.00"], ["2330", "乙", "200"]),
        filing("otc", JAN, ["1101", "甲", "110", "-", "-", "-", "10"]),  # on two markets, where otc counts
        filing("sii", FEB, ["1101", "甲", "5"], ["9999", "丙", "5"], host_rank=2),
    ])
    B.write(root, "watchlist", B.WATCHLIST, [(1, "1101", "sii", "甲", "A", "S"), (2, "2330", "otc", "乙", "B", "S"), (3, "2330", "sii", "乙", "B", "S")])
    B.write(root, "revenue_store", B.STORE, [B.store_row("2024-01", "1101", 105), B.store_row("2023-01", "1101", 84), B.store_row("2024-01", "2330", 200)])
    B.write(root, "api_responses", B.API, [B.api_row(1, "x", B.api_body([("1101", 2024, 1, 112), ("2330", 2024, 1, 200), ("2330", 2024, 3, 9)]))])
    hosts = B.pa.schema([("host_rank", B.pa.int32()), ("host", B.pa.string()), ("role", B.pa.string())])
    B.write(root, "mirror_hosts", hosts, [(1, P.HOSTS[1], "primary"), (2, P.HOSTS[2], "mirror")])
    return root


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_revision_audit(spark, folder):
    assert rows(J.revision_audit(spark, folder)) == [("2024-01", "1101", Decimal(105), Decimal(110), Decimal(5))]


def test_reported_growth_check(spark, folder):
    assert rows(J.reported_growth_check(spark, folder)) == [
        ("2024-01", "1101", "otc", 10.0, pytest.approx(25), pytest.approx(-15)),
        ("2024-01", "1101", "sii", 25.0, pytest.approx(25), pytest.approx(0)),
    ]


def test_source_reconciliation(spark, folder):
    assert rows(J.source_reconciliation(spark, folder)) == [("2024-01", "1101", Decimal(110), Decimal(112), Decimal(2))]
    assert rows(J.source_reconciliation(spark, folder, as_of="2024-01-15")) == []  # the month isn't due yet


def test_ingest_coverage(spark, folder):
    found = rows(J.ingest_coverage(spark, folder, start="2024-01", as_of="2024-05-15"))
    assert found == [("2024-02", 1, 0, True), ("2024-03", 0, 1, True), ("2024-04", 0, 0, False)]
    assert rows(J.ingest_coverage(spark, folder, start="2024-01", as_of="2024-02-15")) == []


def test_source_manifest(spark, folder):
    found = rows(J.source_manifest(spark, folder, "2024-01", "2024-02"))
    landed = {(1, "sii", JAN, 0), (1, "otc", JAN, 0), (2, "sii", FEB, 0)}
    files = [(rank, market, month, suffix) for rank in (1, 2) for market in ("sii", "otc") for month in (JAN, FEB) for suffix in (0, 1)]
    assert found == sorted((P.path_of(*f), *f, f in landed) for f in files)
    assert rows(J.source_manifest(spark, folder, "2024-02", "2024-01")) == []
