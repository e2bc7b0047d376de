"""A refreshed store feeds the metrics and report jobs, and earlier results stay readable."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from panelkit.plans import refresh, reporting


def test_reports_read_the_refreshed_store(spark, small_tables, scratch):
    path = scratch + "/store"
    saved = refresh.refresh_store_batch(spark, small_tables, store_path=path)
    latest = saved.agg(F.max("date")).first()[0]
    assert latest > reporting.store(spark, small_tables).agg(F.max("date")).first()[0]

    metrics = reporting.compute_metrics(spark, small_tables, out_dir=scratch + "/metrics", store_path=path)
    assert metrics.count() == saved.count()

    payload = reporting.export_dashboard_payload(
        spark, small_tables, out_dir=scratch + "/payload", metrics_path=scratch + "/metrics/metrics", store_path=path
    )
    assert payload.count() == saved.select("code").distinct().count()
    (line,) = spark.read.text(scratch + "/payload/metadata").collect()
    assert latest in json.loads(line.value).values()


def test_a_later_run_leaves_an_earlier_result_readable(spark, small_tables):
    first = reporting.compute_metrics(spark, small_tables)
    rows = first.count()
    reporting.compute_metrics(spark, small_tables)
    assert first.agg(F.count("code")).first()[0] == first.count() == rows
