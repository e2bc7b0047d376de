"""Store versions, change lists and the metrics that follow them.  All companies and amounts are made up."""

from __future__ import annotations

import os
import shutil
from decimal import Decimal

import pytest

from panelkit.operators.metrics import METRIC_COLUMNS, compute_metrics
from panelkit.operators.quality import StoreValidationError
from panelkit.sources import schemas, versions
from panelkit.streaming import deltas
from panelkit.streaming.metrics import follow_store
from tests.builders import store_row
from tests.oracle import rows_of_spark

PANEL = [store_row(f"{year}-{month:02d}", code, 100 * month + int(code)) for year in (2022, 2023, 2024) for month in (1, 2, 12) for code in ("1101", "2330")]


def frame(spark, rows):
    return spark.createDataFrame(rows, schemas.REVENUE_STORE)


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def scanned_years(df):
    return {part for file in df.inputFiles() for part in file.split("/") if part.startswith("year=")}


def test_an_upsert_makes_a_version_of_the_years_it_changes(spark, scratch):
    store = versions.VersionedStore(spark, scratch)
    assert store.version() == 0 and store.read().count() == 0
    store.start(frame(spark, PANEL))
    assert store.start(frame(spark, [])) == 1  # there is a version already
    new = [store_row("2023-02", "2330", 7), store_row("2023-03", "1101", 8), store_row("2022-01", "1101", 1201, name_ko="other"), PANEL[-1]]
    assert store.upsert(frame(spark, new)) == 2
    assert store.holders() == {"2022": 2, "2023": 2, "2024": 1}
    kept = [r for r in PANEL if r[:2] not in {n[:2] for n in new}]
    assert rows_of(store.read()) == rows_of(frame(spark, kept + new))
    assert rows_of(store.read(version=1)) == rows_of(frame(spark, PANEL))
    changes = {(r.date, r.code): (r.change, r.old_revenue, r.revenue) for r in store.changes(2).collect()}
    assert changes == {
        ("2023-02", "2330"): ("revised", Decimal(2530), Decimal(7)), ("2023-03", "1101"): ("added", None, Decimal(8)),
        ("2022-01", "1101"): ("relabelled", Decimal(1201), Decimal(1201)),
    }
    assert store.upsert(frame(spark, new)) == 2  # nothing changes, so there is no new version
    assert scanned_years(store.read(years=["2023"])) == {"year=2023"}
    assert rows_of(versions.read_store(spark, scratch)) == rows_of(store.read())


def test_a_run_that_dies_leaves_the_store_readable(spark, scratch, monkeypatch):
    store = versions.VersionedStore(spark, scratch)
    store.start(frame(spark, PANEL))
    before = store.read()

    def fail(*_):
        raise OSError("made up for the test")

    with monkeypatch.context() as patched:
        patched.setattr(versions, "write_table", fail)  # new rows are written, the version is not
        with pytest.raises(OSError, match="made up"):
            store.upsert(frame(spark, [store_row("2024-01", "1101", 5)]))
    assert os.path.exists(scratch + "/data/2") and store.version() == 1
    assert rows_of(store.read()) == rows_of(before) == rows_of(frame(spark, PANEL))
    assert store.upsert(frame(spark, [store_row("2024-01", "1101", 6)])) == 2
    assert rows_of(before) == rows_of(frame(spark, PANEL))  # readers of the old version keep it
    with pytest.raises(StoreValidationError):
        store.upsert(frame(spark, [store_row("2024-13", "1101", 5)]))
    assert store.version() == 2


def test_replacing_drops_rows_and_whole_years(spark, scratch):
    store = versions.VersionedStore(spark, scratch)
    store.start(frame(spark, PANEL))
    left = [r for r in PANEL if r[0] < "2024" and r[:2] != ("2023-02", "1101")]
    store.replace(frame(spark, left))
    assert rows_of(store.read()) == rows_of(frame(spark, left))
    assert store.holders() == {"2022": 1, "2023": 2}
    assert {r.change for r in store.changes(2).collect()} == {"removed"}


def test_metrics_follow_the_changed_companies(spark, scratch):
    def expected():
        return sorted(rows_of_spark(compute_metrics(store.read().select("date", "code", "revenue")).select(*METRIC_COLUMNS)), key=repr)

    store, path = versions.VersionedStore(spark, scratch + "/store"), scratch + "/metrics"
    store.start(frame(spark, PANEL))
    assert sorted(rows_of_spark(follow_store(store, path)), key=repr) == expected()
    store.upsert(frame(spark, [store_row("2023-02", "2330", 7)]))
    store.upsert(frame(spark, [store_row("2023-04", "2330", 9)]))  # two versions behind
    assert sorted(rows_of_spark(follow_store(store, path)), key=repr) == expected()
    assert {r.code for r in spark.read.parquet(path + "/changes/3").collect()} == {"2330"}
    store.replace(frame(spark, [r for r in PANEL if r[1] == "1101"]))
    assert sorted(rows_of_spark(follow_store(store, path)), key=repr) == expected()


def test_delta_table_carries_the_whole_table_now_and_then(spark, scratch, monkeypatch):
    monkeypatch.setattr(deltas, "WRITES_BETWEEN_FULL", 2)
    schema = frame(spark, []).select("code", "revenue").schema
    table = deltas.DeltaTable(spark, scratch, schema, ["code"])
    assert table.last() == -1 and table.read().count() == 0
    expected = {}
    for n in range(6):
        code = f"{1000 + n % 4}"
        rows = [(code, Decimal(10 * n + k)) for k in range(n % 3)]  # every third write leaves a group without rows
        for _ in range(2):  # a write that is repeated changes nothing
            table.write(n, spark.createDataFrame(rows, schema), spark.createDataFrame([(code,)], "code string"))
        expected[code] = rows
        assert rows_of(table.read()) == sorted((r for group in expected.values() for r in group), key=repr)
    assert sorted(os.listdir(scratch + "/full")) == ["2", "5"]
    shutil.copytree(scratch + "/changes/4", scratch + "/changes/9", ignore=lambda *_: ["_SUCCESS", "._SUCCESS.crc"])
    assert table.last() == 5  # an unfinished write doesn't count
