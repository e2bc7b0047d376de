"""Streams absorb landed files in several batches, survive a restart, and end equal to batch."""

from __future__ import annotations

import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from panelkit.operators.reconcile import STORE_COLUMNS
from panelkit.plans import favourites, reporting
from panelkit.streaming import favourites as favourite_streams
from panelkit.streaming import metrics as metric_streams
from panelkit.streaming import refresh as refresh_streams
from tests.oracle import rows_of_spark


def land(source: str, target_dir: str, name: str, sort_by: str, parts: int) -> list[str]:
    """Split one table into ``parts`` files in arrival order; returns their paths (not yet landed)."""
    table = pq.read_table(source).sort_by(sort_by)
    step = -(-table.num_rows // parts)
    staged = []
    for i in range(parts):
        path = os.path.join(target_dir, "staged", f"part-{i:03d}.parquet")
        os.makedirs(os.path.dirname(path), exist_ok=True)
        pq.write_table(table.slice(i * step, step), path)
        staged.append(path)
    os.makedirs(os.path.join(target_dir, f"{name}.parquet"), exist_ok=True)
    return staged


def arrive(staged: list[str], target_dir: str, name: str) -> None:
    for p in staged:
        shutil.copy(p, os.path.join(target_dir, f"{name}.parquet", os.path.basename(p)))


def same(a, b):
    return sorted(rows_of_spark(a), key=repr) == sorted(rows_of_spark(b), key=repr)


@pytest.fixture()
def landing(tables, scratch):
    def make(name, sort_by, parts=4):
        folder = os.path.join(scratch, "landing")
        staged = land(os.path.join(tables, f"{name}.parquet"), folder, name, sort_by, parts)
        for other in ["watchlist", "revenue_store", "mirror_hosts"]:
            if other != name:
                shutil.copy(os.path.join(tables, f"{other}.parquet"), os.path.join(folder, f"{other}.parquet"))
        return folder, staged
    return make


def test_favourites_stream_with_restart(spark, tables, scratch, landing):
    folder, staged = landing("favourite_events", "received_at")
    out = os.path.join(scratch, "fav")
    arrive(staged[:2], folder, "favourite_events")
    favourite_streams.favourites_state_stream(spark, folder, out_dir=out, max_files=1).collect()
    arrive(staged[2:], folder, "favourite_events")
    # A redelivered file lands again under a new name: its events must not count twice.
    shutil.copy(staged[1], os.path.join(folder, "favourite_events.parquet", "again.parquet"))
    got = favourite_streams.favourites_state_stream(spark, folder, out_dir=out, max_files=1)
    assert same(got, favourites.current_favourites(spark, tables))


def test_counts_stream_with_restart(spark, tables, scratch, landing):
    folder, staged = landing("favourite_events", "received_at", parts=3)
    out = os.path.join(scratch, "counts")
    arrive(staged[:1], folder, "favourite_events")
    favourite_streams.favourite_counts_stream(spark, folder, out_dir=out).collect()
    arrive(staged[1:], folder, "favourite_events")
    got = favourite_streams.favourite_counts_stream(spark, folder, out_dir=out, max_files=1)
    expected = favourites.favourite_popularity(spark, tables).select("code", "users")
    assert same(got, expected)


def test_metrics_stream_applies_late_rows(spark, tables, scratch, landing):
    # Rows arrive in code order, so most codes get their history in pieces.
    folder, staged = landing("revenue_store", "date", parts=5)
    out = os.path.join(scratch, "metrics")
    arrive(staged[:3], folder, "revenue_store")
    metric_streams.metrics_refresh_stream(spark, folder, out_dir=out, max_files=1).collect()
    arrive(staged[3:], folder, "revenue_store")
    got = metric_streams.metrics_refresh_stream(spark, folder, out_dir=out, max_files=2)
    expected = reporting.metrics_of(spark, tables).select(*metric_streams.OUTPUT_COLUMNS)
    assert same(got, expected)


def test_refresh_stream_equals_one_batch(spark, tables, scratch, landing):
    folder, staged = landing("filing_pages", "fetched_at", parts=4)
    out = os.path.join(scratch, "refresh")
    arrive(staged[:2], folder, "filing_pages")
    refresh_streams.refresh_store_stream(spark, folder, out_dir=out, max_files=1).collect()
    arrive(staged[2:], folder, "filing_pages")
    got = refresh_streams.refresh_store_stream(spark, folder, out_dir=out, max_files=1).select(*STORE_COLUMNS)
    once = refresh_streams.refresh_store_stream(spark, tables, out_dir=os.path.join(scratch, "once")).select(*STORE_COLUMNS)
    assert same(got, once)


def test_refresh_stream_matches_its_batch_definition(spark, tables, scratch):
    from pyspark.sql import functions as F

    from panelkit.functions.calendar import reporting_cutoff
    from panelkit.operators.reconcile import enrich_entities, filter_watched, upsert_panel, watchlist_dimension
    from panelkit.plans.refresh import page_rows
    from panelkit.sources.catalog import read_table

    watch = watchlist_dimension(read_table(spark, tables, "watchlist"))
    rows = filter_watched(page_rows(spark, tables), watch).where(F.col("date") <= reporting_cutoff("2026-07-09"))
    expected = upsert_panel(read_table(spark, tables, "revenue_store"), enrich_entities(rows, watch))
    got = refresh_streams.refresh_store_stream(spark, tables, out_dir=os.path.join(scratch, "def"))
    assert same(got.select(*STORE_COLUMNS), expected.select(*STORE_COLUMNS))


def test_redelivered_ids_are_dropped_across_batches(spark, tables, scratch, landing):
    folder, staged = landing("favourite_events", "received_at", parts=2)
    out = os.path.join(scratch, "redelivery")
    arrive(staged[:1], folder, "favourite_events")
    _, first = favourite_streams.run_favourites_stream(spark, folder, "favourites_state_stream", out)
    added = sum(op["numRowsUpdated"] for p in first.recentProgress for op in p["stateOperators"])
    assert added > 0
    # The same file lands again under a new name: every id in it was seen before.
    shutil.copy(staged[0], os.path.join(folder, "favourite_events.parquet", "again.parquet"))
    _, again = favourite_streams.run_favourites_stream(spark, folder, "favourites_state_stream", out)
    batches = [p for p in again.recentProgress if p["numInputRows"] > 0]
    assert batches
    assert all(op["numRowsUpdated"] == 0 for p in batches for op in p["stateOperators"])


def test_favourites_stream_without_any_company(spark, tables, scratch):
    """Every landed event lacks a company: the outputs are empty, not missing."""
    folder = os.path.join(scratch, "no_company")
    os.makedirs(os.path.join(folder, "favourite_events.parquet"))
    events = pq.read_table(os.path.join(tables, "favourite_events.parquet")).slice(0, 20)
    events = events.set_column(events.schema.get_field_index("code"), "code",
                               pa.nulls(events.num_rows, pa.string()))
    pq.write_table(events, os.path.join(folder, "favourite_events.parquet", "part-000.parquet"))
    out = os.path.join(scratch, "no_company_job")
    assert favourite_streams.favourites_state_stream(spark, folder, out_dir=out).count() == 0
    assert favourite_streams.favourite_counts_stream(spark, folder, out_dir=out + "_counts").count() == 0


def test_metrics_stream_before_anything_lands(spark, tables, scratch):
    folder = os.path.join(scratch, "nothing_landed")
    os.makedirs(os.path.join(folder, "revenue_store.parquet"))
    got = metric_streams.metrics_refresh_stream(spark, folder, out_dir=os.path.join(scratch, "nothing_job"))
    assert got.count() == 0
    assert got.columns == metric_streams.OUTPUT_COLUMNS
