"""Batch explanation requests to a caller-supplied model inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from funnelscope.explain.replies import parse_reply
from funnelscope.sources.sinks import read_explanations, write_explanations

REPLY_SCHEMA = T.StructType([
    T.StructField("channel", T.StringType()),
    T.StructField("prompt", T.StringType()),
    T.StructField("reply", T.StringType()),
    T.StructField("error", T.StringType()),
])


def _caller(complete: Callable[[str], str]):
    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            replies, errors = [], []
            for prompt in pdf["prompt"]:
                try:
                    replies.append(complete(prompt))
                    errors.append(None)
                except Exception as exc:  # a failed call is recorded for its cohort only
                    replies.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield pd.DataFrame({
                "channel": pdf["channel"], "prompt": pdf["prompt"], "reply": replies, "error": errors,
            })
    return call


def explain_cohorts(prompts: DataFrame, complete: Callable[[str], str], out_dir: str,
                    parallelism: int | None = None) -> DataFrame:
    """Ask ``complete(prompt) -> reply`` about every cohort and save the parsed results.

    The calls run in ``mapInPandas`` tasks: ``parallelism`` of them, by default
    as many as the cluster runs at once.  A raising call is recorded in ``error`` for its cohort and the
    batch goes on.  Replies are written once to ``out_dir/replies`` and read
    back, so a retried or re-evaluated plan never calls the model again for
    the results it returns; the parsed explanations of answered cohorts are
    saved as JSON lines in ``out_dir/explanations``.

    Returns ``channel, why, fix, metric, error`` per cohort.
    """
    spark: SparkSession = prompts.sparkSession
    # Dealt out in turn and not by key, so that few cohorts still spread over all tasks.
    todo = prompts.select("channel", "prompt").repartition(parallelism or spark.sparkContext.defaultParallelism)
    replies = todo.mapInPandas(_caller(complete), REPLY_SCHEMA)
    replies.write.mode("overwrite").parquet(f"{out_dir}/replies")
    saved = spark.read.schema(REPLY_SCHEMA).parquet(f"{out_dir}/replies")
    parsed = saved.select("channel", "error", parse_reply(F.col("reply")).alias("p")).select(
        "channel", "p.why", "p.fix", "p.metric", "error"
    )
    write_explanations(parsed.filter(F.col("error").isNull()), f"{out_dir}/explanations")
    return parsed


def load_explanations(spark: SparkSession, out_dir: str) -> DataFrame:
    """The explanation store written by ``explain_cohorts`` (empty when absent)."""
    return read_explanations(spark, f"{out_dir}/explanations")
