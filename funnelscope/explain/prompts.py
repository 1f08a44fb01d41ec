"""One explanation request per cohort, worded by how far its evidence can be trusted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelscope.config import HYPOTHESIS, NEEDS_VALIDATION, OBSERVED, Funnel
from funnelscope.functions import pipeline_rate
from funnelscope.operators import funnel as fn

# Tone per evidence tier, and the instruction that sets it.
TONES = {
    OBSERVED: ("confident", "The pattern is stable and well sampled, so state the most likely cause plainly."),
    HYPOTHESIS: ("hypothesis", "Weekly rates move a lot, so present the cause as a hypothesis to test, not as a fact."),
    NEEDS_VALIDATION: ("low_confidence", "The sample is small, so offer a tentative, low-confidence guess and say that more data is needed."),
}

PROMPT_TEMPLATE = (
    "You are a growth analyst reviewing a merchant onboarding funnel.\n"
    "Cohort (acquisition channel): %s\n"
    "Merchants in cohort: %s\n"
    "Evidence tier: %s\n"
    "Activation rate: %s%%\n"
    "Funnel, percent of the cohort reaching each step: %s\n"
    "Biggest drop: %s (%s points)\n"
    "%s\n"
    "Answer in exactly three lines:\n"
    "WHY: the most likely reason merchants stop at that step\n"
    "FIX: one concrete product change to try\n"
    "METRIC: the number that would show the fix worked"
)


def funnel_json(stats: DataFrame, funnel: Funnel) -> DataFrame:
    """Per cohort, a JSON object from step key to rounded funnel percent, in step order."""
    pcts = F.array(*[
        pipeline_rate(F.col(f"reached_{s}"), F.col("n")) for s in range(1, funnel.size + 1)
    ])
    return stats.select("channel", F.to_json(F.map_from_arrays(funnel.key_array(), pcts)).alias("funnel_json"))


def build_prompts(insights: DataFrame, counts: DataFrame, funnel: Funnel) -> DataFrame:
    """One prompt per cohort of ``cohort_insights`` (channel, tier, tone, funnel JSON, prompt)."""
    tone = F.create_map(*[x for tier, (t, _) in TONES.items() for x in (F.lit(tier), F.lit(t))])
    instruction = F.create_map(*[x for tier, (_, i) in TONES.items() for x in (F.lit(tier), F.lit(i))])
    shape = funnel_json(fn.cohort_stats(counts, funnel), funnel)
    tier = F.col("evidence_tier")
    prompt = F.format_string(
        PROMPT_TEMPLATE,
        F.col("channel"), F.col("n"), tier, F.col("activation_rate"), F.col("funnel_json"),
        F.col("biggest_drop_step"), F.col("drop_percentage"), F.try_element_at(instruction, tier),
    )
    return insights.join(shape, "channel", "left").select(
        "channel", tier.alias("tier"), F.try_element_at(tone, tier).alias("tone"), "funnel_json",
        prompt.alias("prompt"),
    )
