"""Reading the tables of a folder with explicit schemas.

A *tables folder* holds one Parquet dataset per table, named
``<folder>/<table>.parquet`` (a single file or a directory of part files).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from panelkit.sources import schemas


class MissingTableError(FileNotFoundError):
    """A table the job needs does not exist."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def complete_folders(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the numbered folders below ``path`` that Spark finished writing."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [f.getPath().getName() for f in fs.listStatus(jpath)] if fs.exists(jpath) else []
    return sorted(int(n) for n in names if n.isdigit() and path_exists(spark, f"{path}/{n}/_SUCCESS"))


def read_table(spark: SparkSession, root: str, name: str, missing_ok: bool = False) -> DataFrame:
    """Read table ``name`` from ``root`` with its declared schema.

    A missing table raises :class:`MissingTableError`, unless ``missing_ok``
    is set, in which case an empty DataFrame with the schema is returned.
    """
    schema = schemas.TABLES[name]
    path = table_path(root, name)
    if not path_exists(spark, path):
        if missing_ok:
            return spark.createDataFrame([], schema)
        raise MissingTableError(f"table {name!r} not found at {path}")
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        raise MissingTableError(f"table {name!r} unreadable at {path}: {exc}") from exc


def stream_path(root: str, name: str) -> str:
    """Glob path for a streaming read of one table; works for a file or a folder."""
    return f"{root.rstrip('/')}/{name}[.]parquet"


def read_table_stream(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(stream_path(root, name))
