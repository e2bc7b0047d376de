"""Reading files as they land: a folder of filing pages and the watchlist file.

Both readers return the rows of the table of the same name, so the result can
be written into a tables folder or given to an operator.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.sources import schemas

#: ``<market>/rev_<year>_<month>_<suffix>.html``, the year counted from 1911 and no number padded.
PAGE_FILE = r"/([^/]+)/rev_([1-9][0-9]{0,2})_([1-9]|1[0-2])_(0|[1-9][0-9]{0,3})\.html\z"
YEAR_ZERO = 1911
FETCHED = 200

WATCHLIST_FILE = "companies array<struct<code: string, market: string, name_zh: string, name_ko: string, sector: string>>"


FILES = "path string, modificationTime timestamp, length long, content binary"


def _root(spark: SparkSession, folder: str) -> str:
    """The folder as the paths of its files name it."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(root).toString().rstrip("/")


def _pages(files: DataFrame, root: str, hosts: DataFrame) -> DataFrame:
    files = files.withColumn("below", F.expr(f"substring(path, {len(root) + 2})")).where(F.col("below").rlike(PAGE_FILE))
    named = hosts.select("host_rank", "host", F.regexp_replace("host", r"\A[a-z]+://", "").alias("name"))

    def part(group: int) -> F.Column:
        return F.regexp_extract("below", PAGE_FILE, group)

    return files.join(named, F.substring_index("below", "/", 1) == F.col("name")).select(
        F.concat("host", F.expr("substring(below, length(name) + 1)")).alias("path"),
        "host_rank",
        part(1).alias("market"),
        F.make_date(part(2).cast("int") + YEAR_ZERO, part(3).cast("int"), F.lit(1)).alias("period"),
        part(4).cast("int").alias("suffix"),
        F.lit(FETCHED).alias("status"),
        "content",
        F.col("modificationTime").alias("fetched_at"),
    )


def read_page_files(spark: SparkSession, folder: str, hosts: DataFrame) -> DataFrame:
    """The pages below ``folder``, as rows of the ``filing_pages`` table.

    Files lie under the name of the host they came from, in the host's own
    folders: ``<folder>/<host>/.../<market>/rev_<year>_<month>_<suffix>.html``.
    ``hosts`` is the ``mirror_hosts`` table.  Only fetched pages are saved, so
    every status is 200; ``fetched_at`` is the file's modification time.
    Files with other names or of other hosts are no filing pages and are left out.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.html").load(folder)
    return _pages(files, _root(spark, folder), hosts)


def stream_page_files(spark: SparkSession, folder: str, hosts: DataFrame, max_files: int | None = None) -> DataFrame:
    """The same rows as a stream of files: each run gets those that landed since the last."""
    reader = spark.readStream.format("binaryFile").schema(FILES).option("recursiveFileLookup", True).option("pathGlobFilter", "*.html")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return _pages(reader.load(folder), _root(spark, folder), hosts)


@contextmanager
def many_small_files(spark: SparkSession) -> Iterator[None]:
    """Give each task hundreds of page files to list and to parse; Spark's defaults are one and 32.

    A stream keeps the settings that hold when it starts.
    """
    tasks = str(4 * spark.sparkContext.defaultParallelism)
    wanted = {"spark.sql.sources.parallelPartitionDiscovery.parallelism": tasks, "spark.sql.files.openCostInBytes": str(256 * 1024)}
    before = {name: spark.conf.get(name) for name in wanted}
    for name, value in wanted.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def read_watchlist_file(spark: SparkSession, path: str) -> DataFrame:
    """The ``companies`` of a watchlist JSON file, numbered from 1 in file order.

    Codes stay text.  Other fields of the file are ignored.
    """
    listed = spark.read.schema(WATCHLIST_FILE).json(path, multiLine=True, encoding="UTF-8")
    rows = listed.select(F.posexplode("companies").alias("place", "company"))
    return rows.select((F.col("place") + 1).cast("long").alias("entry_no"), "company.*").select(*schemas.WATCHLIST.names)
