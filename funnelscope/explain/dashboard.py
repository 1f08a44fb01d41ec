"""Explanations of the dashboard's cohorts, backed by the evidence it shows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelscope.explain.batch import explain_cohorts
from funnelscope.explain.prompts import TONES

FAILED, NOTHING = "⚠ ", "—"

TEMPLATE = """Channel: %s
Merchants: %s, of which %s%% activated
Step that loses most: %s, where %s%% of those who get there give up
Trust in these figures: %s. %s
Evidence:
%s

Using only the figures above, reply with exactly three lines.
WHY: what probably stops merchants at this step
FIX: one change worth trying first
METRIC: what to measure to see whether it helps"""


def dashboard_prompts(scorecard: DataFrame) -> DataFrame:
    """One prompt per row of the dashboard scorecard, beside the figures that it names."""
    shown = scorecard.select("channel", "n", "activation_rate", F.col("worst_step").alias("drop_step"),
                             F.col("worst_drop").alias("drop_pct"), F.col("evidence_tier").alias("tier"),
                             F.col("bullets").alias("evidence_bullets"))
    manner = F.create_map(*[F.lit(x) for tier, (_, instruction) in TONES.items() for x in (tier, instruction)])
    evidence = F.when(F.size("evidence_bullets") > 0, F.array_join("evidence_bullets", "\n")).otherwise("none yet")
    return shown.withColumn("prompt", F.format_string(
        TEMPLATE, "channel", "n", "activation_rate", "drop_step", "drop_pct", "tier",
        F.try_element_at(manner, F.col("tier")), evidence))


def explain_dashboard(scorecard: DataFrame, complete: Callable[[str], str], out_dir: str,
                      parallelism: int | None = None) -> DataFrame:
    """Ask ``complete(prompt) -> reply`` about every cohort of the scorecard.

    Returns each cohort's figures, prompt, why, fix and metric.  If the call fails or the
    reply lacks a part, ``why`` holds a warning and the others a dash; other cohorts are
    not affected.  Replies are saved in ``out_dir``, so reading the result again calls
    no model.
    """
    prompts = dashboard_prompts(scorecard)
    replies = explain_cohorts(prompts, complete, out_dir, parallelism)
    parts = ("why", "fix", "metric")
    missing = F.concat_ws(", ", *[F.when(F.col(p).isNull(), p.upper()) for p in parts])
    failure = F.coalesce("error", F.when(missing != "", F.concat(F.lit("The reply lacks "), missing)))
    fine = failure.isNull()
    answers = replies.select(
        "channel", F.when(fine, F.col("why")).otherwise(F.concat(F.lit(FAILED), failure)).alias("why"),
        *[F.when(fine, F.col(p)).otherwise(NOTHING).alias(p) for p in parts[1:]])
    return prompts.join(answers, "channel")
