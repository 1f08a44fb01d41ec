"""One job per operator: a function of (spark, tables_folder) over whole tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelscope.llm import (
    decontamination, near_dups, neighbours, phrases, pieces, pii, quality, sharding, toxicity, url_filter, vector_dups, wrappers,
)


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def shard_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's place in 16 shards of near-equal bytes."""
    return sharding.kd_shards(_table(spark, tables, "documents"), shards=16).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_private_data(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in every document, as counts per kind, spans and a digest of the checked ones."""
    found = pii.with_private_spans(_table(spark, tables, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in pii.PATTERNS],
                        F.sha2(_listed(F.col("base_spans")), 256).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"))


URL_RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
             ("block", "net/es/"), ("block", "net/fr/")]


def judge_page_urls(spark: SparkSession, tables: str) -> DataFrame:
    """Whether to keep each page, by its URL."""
    return url_filter.judge_urls(_table(spark, tables, "pages"), URL_RULES)


def score_document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """How good every document's text is, as the labels mark quality."""
    scored = quality.score_quality(_table(spark, tables, "documents"), _table(spark, tables, "labels"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def score_document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """How toxic every document's text is, as the labels mark toxicity."""
    scored = toxicity.score_toxicity(_table(spark, tables, "documents"), _table(spark, tables, "labels"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def group_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's group of texts that are at least 85 % alike."""
    return near_dups.near_duplicates(_table(spark, tables, "documents"), percent=85)


def find_benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and the share they hold."""
    return decontamination.contained_items(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"))


def piece_model() -> str:
    """The SentencePiece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's piece ids, their number, and a checksum of the text they decode to."""
    encoded = pieces.encode(_table(spark, tables, "documents"), piece_model())
    return pieces.decode(encoded, piece_model()).select(
        "doc_id", "ids", F.size("ids").alias("n_pieces"), F.crc32(F.col("text").cast("binary")).alias("decoded_crc32"))


def search_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return neighbours.nearest(_table(spark, tables, "embeddings"), F.col("vec_id") % 100 == 0, near=10)


def extract_page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page."""
    return wrappers.extract(_table(spark, tables, "pages"))


def find_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The 2,000 phrases of each language whose words most often occur together."""
    return phrases.collocations(_table(spark, tables, "documents"), least=100, top=2000)


def group_near_duplicate_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Every vector's links to nearly parallel ones of its label, and its group."""
    return vector_dups.near_duplicate_vectors(_table(spark, tables, "embeddings"), least=0.93)
