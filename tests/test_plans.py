"""Physical plans keep the shape the jobs are designed for."""

from __future__ import annotations

import re

from panelkit.plans import favourites, filing_ingest, reporting


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_metrics_shuffle_once_on_code(spark, tables):
    text = plan(reporting.metrics_of(spark, tables))
    exchanges = re.findall(r"Exchange (\w+)\(([^)]*)", text)
    assert len(exchanges) == 1
    kind, keys = exchanges[0]
    assert kind == "hashpartitioning" and keys.startswith("code")
    assert "Python" not in text and "ArrowEval" not in text


def test_latest_month_is_a_scalar_subquery(spark, tables):
    from panelkit.operators.reports import latest_snapshot

    text = plan(latest_snapshot(reporting.metrics_of(spark, tables)))
    assert "Subquery" in text
    assert "NestedLoopJoin" not in text and "Cartesian" not in text


def test_only_the_page_parse_runs_python(spark, tables):
    text = plan(filing_ingest.ingest_filing_pages(spark, tables))
    assert text.count("MapInArrow") == 1
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_page_ingest_shuffles_once(spark, tables):
    text = plan(filing_ingest.ingest_filing_pages(spark, tables))
    (keys,) = re.findall(r"Exchange hashpartitioning\(([^)]*)", text)
    assert keys.startswith("period") and "code" not in keys
    # Only what the result needs is shuffled.
    assert "note_text" not in text and "content" not in text[: text.index("MapInArrow")]


def test_pages_are_filtered_before_python(spark, tables):
    text = plan(filing_ingest.filing_table_rows(spark, tables))
    scan = text[text.index("FileScan"):]
    assert "EqualTo(status,200)" in scan


def test_top_k_per_month_is_a_group_limit(spark, tables):
    text = plan(favourites.heavy_hitter_companies(spark, tables))
    assert "WindowGroupLimit" in text


def test_no_list_of_a_months_companies_is_kept_for_each_of_them(spark, tables):
    text = plan(favourites.heavy_hitter_companies(spark, tables))
    assert "collect_list" not in text
    # The few large companies go to the events, not the events to them.
    assert re.search(r"BroadcastHashJoin \[month#\d+, code#\d+\], \[month#\d+, code#\d+\], Inner", text)


def test_no_single_partition_window_over_rows(spark, tables):
    for df in [reporting.yoy_report(spark, tables), reporting.rank_by_size(spark, tables),
               favourites.favourite_popularity(spark, tables)]:
        text = plan(df)
        windows = [w for w in re.findall(r"Window \[.*?\], \[(.*?)\]", text)]
        # The only unpartitioned window runs over one row per range partition.
        for partition_keys in windows:
            assert partition_keys != "" or "_part" in text
