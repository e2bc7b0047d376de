"""Files written by the jobs: store layout, CSV byte-order mark, JSON nulls and non-ASCII text."""

from __future__ import annotations

import glob
import json
import os

from panelkit.plans import refresh, reporting


def test_store_layout_and_csv_copy(spark, tables, scratch):
    stored = refresh.refresh_store_batch(spark, tables, out_dir=scratch)
    years = sorted(os.path.basename(p) for p in glob.glob(scratch + "/store/data/1/year=*"))
    assert years and all(len(y) == len("year=2020") for y in years)
    parts = sorted(glob.glob(scratch + "/csv/part-*.csv"))
    with open(parts[0], "rb") as f:
        head = f.readline()
    assert head.startswith(b"\xef\xbb\xbf") and head.rstrip().endswith(b"sector")
    lines = sum(1 for p in parts for _ in open(p, encoding="utf-8-sig")) - len(parts)
    assert lines == stored.count()
    summary = spark.read.parquet(scratch + "/summary").collect()[0]
    assert summary["row_count"] == stored.count() and summary["first_month"] <= summary["last_month"]
    # each part file is sorted by code and date, and the parts follow each other in order
    keys = []
    for p in parts:
        with open(p, encoding="utf-8-sig") as f:
            next(f)
            keys += [tuple(line.split(",")[1::-1]) for line in f]
    assert keys == sorted(keys)


def test_payload_json_keeps_nulls_and_text(spark, tables, scratch):
    reporting.export_dashboard_payload(spark, tables, out_dir=scratch)
    text = "".join(open(p, encoding="utf-8").read() for p in glob.glob(scratch + "/companies/part-*.json"))
    first = json.loads(text.splitlines()[0])
    assert first["yoy"][0] is None and '"yoy":[null' in text
    assert any(ord(ch) > 127 for ch in text) and "\\u" not in text
    meta = json.loads(open(glob.glob(scratch + "/metadata/part-*.json")[0], encoding="utf-8").read())
    assert meta["unit"] == "천 NTD" and meta["generated_at"].endswith(" KST") and len(meta["generated_at"]) == 20
