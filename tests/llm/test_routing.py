"""Shards and URL rules against plain-Python versions."""

import os
import zlib

import pytest
from pyspark.sql import functions as F

from panelkit.llm import jobs, sharding, urls


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_shards_are_even_and_keep_copies_together(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    texts = {r.doc_id: r.text or "" for r in jobs.read(spark, tables, "documents").collect()}
    found = jobs.balanced_shards(spark, tables).toPandas()
    assert set(found.doc_id) == set(texts) and len(found) == len(texts)
    for r in found.itertuples():
        data = texts[r.doc_id].encode()
        assert (r.size, r.text_crc32) == (len(data) + 16, zlib.crc32(data))
    assert found.groupby(found.doc_id.map(texts)).shard.nunique().max() == 1
    for _, slots in found.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))
    sizes = found.groupby("shard")["size"].sum()
    assert sizes.max() <= sizes.mean() * 1.02 + found.groupby(found.doc_id.map(texts))["size"].sum().max()
    assert set(found.shard) == set(range(40))


def test_smallest_capacity_equals_a_plain_search(spark):
    def needed(sizes, capacity):
        shards, load = 1, 0
        for s in sizes:
            shards, load = (shards, load + s) if load + s <= capacity else (shards + 1, s)
        return shards

    for sizes, shards in (([5, 1, 1, 1, 8, 2], 3), ([7], 4), ([3] * 10, 4), ([1, 100, 1], 2)):
        best = next(c for c in range(max(sizes), sum(sizes) + 1) if needed(sizes, c) <= shards)
        row = spark.createDataFrame([(sizes,)], "sizes array<long>").select(sharding.smallest_capacity("sizes", shards)).first()
        assert row[0] == best


def test_odd_documents_are_sharded(spark):
    rows = [(i, "copy " * 100) for i in range(50)] + [(i, None) for i in range(50, 60)] + [(60, ""), (61, "x" * 50_000), (61, "x"), (None, "y")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, shard int")
    found = sharding.shard_documents(docs, 4).toPandas()
    assert len(found) == len(rows) and found.shard.between(0, 3).all()
    assert found[found.doc_id < 50].shard.nunique() == 1
    assert found[found.doc_id.between(50, 60)].shard.nunique() == 1
    assert sharding.shard_documents(docs.limit(0), 4).count() == 0


def _judge(url, rules):
    host, path = "", ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        end = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
        host, rest = rest[:end], rest[end:]
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
        path = rest[: min((rest.find(c) for c in "?#" if c in rest), default=len(rest))]
    fits = [(len(h + p), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[1:] if fits else (None, "allow")))


def test_verdicts_equal_a_plain_search(spark, tables):
    pages = {r.page_id: r.url for r in jobs.read(spark, tables, "pages").collect()}
    found = {r.page_id: tuple(r)[1:] for r in jobs.page_verdicts(spark, tables).collect()}
    assert found == {i: _judge(u, jobs.URL_RULES) for i, u in pages.items()}


def test_odd_urls(spark):
    odd = [
        None, "", "x", "://", "http://", "HTTP://A.Example.ORG/es/1?q#f", "http://example.org", "http://notexample.org/es/", "http://org/", "a\nb://com/de/\n",
        "http://É.COM/de/", "http://x.com?/de/", "http://com/de/://org/", "http://" + "a." * 5000 + "org/", "http://example.org/en/1", "http://example.org/en/1",
    ]
    pages = spark.createDataFrame([(i // 2, u, "clash", "clash") for i, u in enumerate(odd)], "page_id long, url string, host string, key string")
    rules = spark.createDataFrame(jobs.URL_RULES + [("net", None, "allow")], "host string, path string, verdict string")
    found = urls.judge_urls(pages, rules).collect()
    assert sorted(map(str, found)) == sorted(
        str(r) for r in (type(found[0])(page_id=i // 2, **dict(zip(("host", "path", "rule", "verdict"), _judge(u, jobs.URL_RULES)))) for i, u in enumerate(odd))
    )
    assert {r.verdict for r in urls.judge_urls(pages, rules.limit(0), default="block").collect()} == {"block"}


def test_the_filter_passes_every_listed_key_and_few_others(spark):
    keys = spark.range(20_000).select(F.concat(F.lit("k"), "id").alias("key"))
    words = urls.blocked_filter(keys).scalar()
    asked = spark.range(40_000).select("id", F.concat(F.lit("k"), "id").alias("key"))
    passed = asked.where(F.get(words, urls._block("key")).bitwiseAND(urls._bits("key")) == urls._bits("key"))
    counts = passed.groupBy((F.col("id") < 20_000).alias("listed")).count().collect()
    found = {r.listed: r["count"] for r in counts}
    assert found[True] == 20_000 and found.get(False, 0) < 1000
