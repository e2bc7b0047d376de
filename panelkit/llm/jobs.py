"""Corpus jobs over a tables folder: ``job(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm import clusters, language, near_duplicates, neighbours, packing, passages, pieces, sharding, topk, toxicity, urls
from panelkit.sources.catalog import table_path


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int) -> F.Column:
    """A document's fold for held-out tests."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def pack_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document packed into sequences of 1,024 tokens."""
    return packing.pack_documents(read(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three of four folds; the last is held out."""
    docs = read(spark, tables_dir, "documents")
    held_out = F.coalesce(_fold(4) == 2, F.lit(False))
    tagger = language.fit(language.training_sample(docs.where(~held_out)))
    found = language.language_of(tagger)("text")
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"
    )


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score and toxic words' offsets of every document, learned from four of five folds."""
    docs = read(spark, tables_dir, "documents")
    held_out = F.coalesce(_fold(5) == 0, F.lit(False))
    tagger = toxicity.fit(toxicity.training_sample(docs, read(spark, tables_dir, "labels").where(~held_out)))
    found = toxicity.toxicity_of(tagger)("text")
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", "found.score", (F.col("found.score") >= 0.5).cast("int").alias("predicted"), "found.starts", "found.ends"
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the class of near copies it belongs to."""
    return near_duplicates.near_duplicate_classes(read(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words or more that several documents share, by word position."""
    return passages.shared_passages(read(spark, tables_dir, "documents"))


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document in one of 40 shards of nearly equal size."""
    placed = sharding.shard_documents(read(spark, tables_dir, "documents"), 40)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def top_inner_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five highest integer inner products of every fiftieth vector with all others."""
    return topk.exact_top_k(read(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0, 5)


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About the 20 nearest neighbours of every twentieth vector among all others."""
    return neighbours.nearest_neighbours(read(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0, 20)


#: Host and path, each with what happens to the pages under it.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page may be used, by its URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return urls.judge_urls(read(spark, tables_dir, "pages"), rules)


def piece_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece ids of every document, and the text they decode to."""
    model = pieces.PieceTransducer(tokenizer_file("piece_bpe_32k.model"))
    docs = read(spark, tables_dir, "documents").select("doc_id", pieces.encode_with(model)("text").alias("token_ids"))
    return docs.withColumn("decoded", pieces.decode_with(model)("token_ids"))


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector of 64 components in one of 40 clusters, after five rounds."""
    return clusters.cluster_vectors(read(spark, tables_dir, "embeddings"), clusters=40, rounds=5, components=64)
