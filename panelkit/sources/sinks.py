"""Writers for the stored panel and the exported report files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.sources.workspace import ensure_checkpoint_dir

# Writers per partition when partitions of a state table are replaced.
PARTITION_WRITERS = 4


def materialise(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared folder.

    Needed before overwriting partitions that the same plan reads from.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def write_store(panel: DataFrame, path: str) -> None:
    """Save a revenue panel as Parquet partitioned by year, sorted by code and date."""
    out = panel.withColumn("year", F.substring("date", 1, 4))
    # Small years share a task and a large one is split over as many as its size needs.
    out.hint("rebalance", "year").sortWithinPartitions("code", "date").write.mode("overwrite").partitionBy("year").parquet(path)


def export_csv(panel: DataFrame, path: str, bom: bool = True) -> None:
    """Save a CSV copy with a header row, ordered by code and date.

    With ``bom`` the file starts with a UTF-8 byte-order mark, as spreadsheet
    tools expect, by prefixing U+FEFF to the first column name.  Rows are
    range-partitioned on the sort key, so the part files read in order.
    """
    first = panel.columns[0]
    out = panel.withColumnRenamed(first, "﻿" + first) if bom else panel
    key = ["﻿" + first if (bom and c == first) else c for c in ("code", "date")]
    (
        out.repartitionByRange(*key)
        .sortWithinPartitions(*key)
        .write.mode("overwrite")
        .option("header", True)
        .option("encoding", "UTF-8")
        .csv(path)
    )


def write_json_lines(df: DataFrame, path: str) -> None:
    """One JSON object per line, keeping NULL fields and non-ASCII text."""
    df.write.mode("overwrite").option("ignoreNullFields", False).json(path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_col: str, exists: bool) -> None:
    """Replace only the partitions of ``path`` that ``df`` holds rows for.

    ``df`` may be derived from the table at ``path``: it is checkpointed to
    the shared folder first, so the overwrite never deletes files the plan
    still reads.  Rewriting the same rows again gives the same table, which
    keeps stream batches idempotent under retry.
    """
    out = materialise(df)
    # A hot partition (say, the bucket of a company with a tenth of all
    # events) is spread over several writers by a hash of the whole row;
    # the hash is deterministic, so a retried batch writes the same rows.
    spread = F.pmod(F.xxhash64(*out.columns), F.lit(PARTITION_WRITERS))
    writer = out.repartition(partition_col, spread).write.mode("overwrite").partitionBy(partition_col)
    if exists:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)
