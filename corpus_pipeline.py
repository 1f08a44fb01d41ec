"""Turn raw documents into encoded training text, stage by stage.

``run(spark, tables)`` drops poor texts, near-duplicates and documents that hold
benchmark items, redacts personal data and encodes what is left.  Each stage's
result is written to the cluster's shared folder, so a lost executor costs one
stage's tasks and not the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelscope.llm import decontamination, near_dups, pieces, pii, quality
from funnelscope.llm.jobs import piece_model
from funnelscope.llm.storage import free_name
from funnelscope.session import new_run_dir


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    score = free_name(docs, "score")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return quality.with_quality(docs, labels, score).where(F.col(score) >= 0.3).drop(score)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the least id."""
    groups = near_dups.near_duplicates(docs, percent=80)
    return docs.join(groups.where("kept").select("doc_id"), "doc_id", "left_semi")


def drop_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = decontamination.contained_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti")


def redact_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by its kind."""
    clean = pii.redact(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id and piece ids of every document."""
    return pieces.encode(docs, piece_model())


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_benchmarks),
    ("private_data", redact_private_data),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
