"""From raw documents to packed training sequences, in five stages.

Each stage is a function ``(spark, docs, tables_dir) -> DataFrame``; all but
the last return documents with the columns they came with.  The stages set the
session's Arrow batch size (:data:`BATCH_ROWS`).  :func:`run`
writes every stage's result before the next one reads it, so a lost executor
costs at most one stage's tasks; a query's shuffle files go when it ends.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from panelkit.llm import language, near_duplicates, packing, passages, toxicity
from panelkit.llm.jobs import read, tokenizer_file
from panelkit.sources.workspace import brief_shuffles, job_dir

#: A text is rejected if the languages of its words are less sure than this on average.
LEAST_CERTAINTY = 0.4
TOXIC_FROM = 0.5
#: Rows handed to Python at a time.  Texts are long, so Spark's usual 10,000 would take much memory on both sides.
BATCH_ROWS = 1000


def small_batches(spark: SparkSession) -> None:
    """Hand texts to Python in small batches, for the rest of the session."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters and those whose words are in no known language; mixed texts stay."""
    small_batches(spark)
    tagger = language.fit(language.training_sample(docs))
    return docs.where(language.certainty_of(tagger)("text") >= LEAST_CERTAINTY)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a toxic passage."""
    small_batches(spark)
    tagger = toxicity.fit(toxicity.training_sample(docs, read(spark, tables_dir, "labels")))
    found = docs.withColumn("_toxicity", toxicity.toxicity_of(tagger)("text"))
    return found.where(found["_toxicity.score"] < TOXIC_FROM).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    small_batches(spark)
    return near_duplicates.drop_near_duplicates(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds too."""
    small_batches(spark)
    return passages.drop_repeated_passages(docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, placed in sequences of 1,024 tokens."""
    small_batches(spark)
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), group_size=2048, with_ids=True)


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    folder = f"{job_dir(spark, 'corpus', inputs=tables_dir)}/{uuid.uuid4().hex}"
    docs = read(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        with brief_shuffles(spark):
            stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
