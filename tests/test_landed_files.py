"""Landed files give the same rows as the tables made from them."""

import json
from pathlib import Path

from panelkit.operators.filings import table_rows
from panelkit.sources.catalog import read_table
from panelkit.sources.landed_files import many_small_files, read_page_files, read_watchlist_file
from panelkit.sources.sinks import PARTITION_WRITERS
from panelkit.streaming.refresh import PageArchive

KEPT = ["path", "host_rank", "market", "period", "suffix", "status", "content"]


def save(folder: str, name: str, content: bytes) -> None:
    file = Path(folder, name)
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_bytes(content)


def test_page_files_give_the_rows_of_the_table(spark, small_tables, scratch):
    pages = read_table(spark, small_tables, "filing_pages").where("status = 200").select(*KEPT)
    for page in pages.collect():
        save(scratch, page.path.split("://")[1], page.content)
    # Made up: files that are not filing pages.
    save(scratch, "filings.example/filings/monthly/sii/index.html", b"x")
    save(scratch, "filings.example/filings/monthly/sii/rev_107_13_0.html", b"x")
    save(scratch, "other.example/filings/monthly/sii/rev_107_1_0.html", b"x")
    found = read_page_files(spark, scratch, read_table(spark, small_tables, "mirror_hosts"))
    assert found.columns == read_table(spark, small_tables, "filing_pages").columns
    assert sorted(map(tuple, found.select(*KEPT).collect())) == sorted(map(tuple, pages.collect()))
    assert table_rows(found).count() == table_rows(pages).count() > 0


def test_parsed_pages_lie_in_few_files_however_they_are_read(spark, small_tables, scratch):
    pages = read_table(spark, small_tables, "filing_pages").where("period < date '2018-03-01'")
    copies = pages.selectExpr("*", "explode(sequence(1, 10)) copy").selectExpr("concat(path, copy) path", "* except (path, copy)")
    months = PageArchive(spark, scratch + "/rows").add(copies.repartition(20, "path"), 0)
    assert months
    for month in months:
        assert 1 <= len(list(Path(scratch, "rows", f"month={month}").rglob("*.parquet"))) <= PARTITION_WRITERS


def test_settings_for_small_files_end_with_the_stream(spark):
    name = "spark.sql.files.openCostInBytes"
    before = spark.conf.get(name)
    with many_small_files(spark):
        assert spark.conf.get(name) != before
    assert spark.conf.get(name) == before


def test_watchlist_file_gives_the_rows_of_the_table(spark, small_tables, scratch):
    table = read_table(spark, small_tables, "watchlist").orderBy("entry_no")
    companies = [{k: v for k, v in row.asDict().items() if k != "entry_no"} for row in table.collect()]
    save(scratch, "watchlist.json", json.dumps({"comment": "made up", "companies": companies}, ensure_ascii=False, indent=1).encode())
    found = read_watchlist_file(spark, scratch + "/watchlist.json")
    assert found.dtypes == table.dtypes
    assert found.orderBy("entry_no").collect() == table.collect()


def test_an_empty_watchlist_has_no_rows(spark, scratch):
    save(scratch, "watchlist.json", b'{"companies": []}')
    assert read_watchlist_file(spark, scratch + "/watchlist.json").count() == 0
