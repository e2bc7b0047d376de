"""Where jobs keep their outputs, checkpoints and stream progress.

Jobs write under the shared folder the cluster names in
``spark.checkpoint.dir``: every executor can reach it, so materialised
tables and stream checkpoints survive the loss of any single machine.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from panelkit import __version__


class NoSharedFolderError(RuntimeError):
    """Neither an explicit folder nor ``spark.checkpoint.dir`` is configured."""


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session.

    ``spark.checkpoint.dir`` is read first, then a folder named at run time
    with ``SparkContext.setCheckpointDir``.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base and spark.sparkContext.master.startswith("local"):
        # A single-machine session has no cluster folder; it gets a private
        # scratch folder of its own, named on the context for later calls.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="panelkit-"))
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise NoSharedFolderError(
            "set spark.checkpoint.dir to a folder every executor can reach, "
            "or pass an explicit output folder"
        )
    return base.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable: point it at the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark) + "/rdd")


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Queries built inside leave no shuffle files behind.

    Otherwise Spark keeps a query's files until the JVM collects its plan, so a
    job of many steps would hold those of all steps at once.  A frame that is
    read again later computes them again: build what a job returns outside.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, True)
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def job_dir(spark: SparkSession, job: str, out_dir: str | None = None, inputs: str | None = None) -> str:
    """Folder for one job's outputs: ``out_dir``, else ``<shared>/panelkit/<job>/<tag>``.

    ``tag`` is derived from the ``inputs`` folder and the library version,
    so runs over different inputs (and their stream checkpoints) never share
    a folder.  Streams resume from it; batch jobs take :func:`run_dir`.
    """
    if out_dir:
        return out_dir.rstrip("/")
    # The library version is part of the tag: state written by another
    # version (say, a stream's checkpoint) is never resumed by mistake.
    key = f"{(inputs or '').rstrip('/')}|{__version__}"
    tag = hashlib.sha1(key.encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/panelkit/{job}/{tag}"


def stream_dir(spark: SparkSession, job: str, out_dir: str | None = None, inputs: str | None = None) -> str:
    """Folder of a stream's progress and tables, which a later session must find again.

    A folder set with ``setCheckpointDir`` differs from session to session, so on a
    cluster ``out_dir`` or ``spark.checkpoint.dir`` is required.
    """
    lasting = out_dir or spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.master.startswith("local")
    if not lasting:
        raise NoSharedFolderError("a stream needs spark.checkpoint.dir or an explicit output folder, or it would start anew in each session")
    return job_dir(spark, job, out_dir, inputs)


def run_dir(spark: SparkSession, job: str, out_dir: str | None = None, inputs: str | None = None) -> str:
    """Folder for one run of a batch job: ``out_dir``, else a new folder under :func:`job_dir`.

    A later run writes elsewhere, so a result stays readable for as long as
    its reader needs it.
    """
    return job_dir(spark, job, out_dir, inputs) + ("" if out_dir else f"/{uuid.uuid4().hex}")
