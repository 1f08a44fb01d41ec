"""Prompts, the batched model call and reply parsing."""

import pytest
from pyspark.sql import functions as F

from funnelscope.config import ONBOARDING_FUNNEL as FUNNEL
from funnelscope.explain import build_prompts, explain_cohorts, parse_reply, validate_explanations
from funnelscope.explain.batch import load_explanations
from funnelscope.operators.common import merchant_counts
from funnelscope.plans.insights import cohort_insights
from tests.builders import cohort, merchant_rows


def parse(spark, text):
    df = spark.createDataFrame([(text,)], "reply string")
    return df.select(parse_reply(F.col("reply")).alias("p")).select("p.*").collect()[0]


def test_last_tagged_line_wins_and_continuations_are_lost(spark):
    r = parse(spark, "WHY: a\nmore\nWHY: b WHY: c\n  FIX: d")
    assert (r.why, r.fix, r.metric) == ("b  c", None, None)


def test_tags_are_case_sensitive_and_empty_parts_are_present(spark):
    r = parse(spark, "  \r\nWHY: x\r\nwhy: y\r\nFIX:\r\nMETRIC:  m   \n")
    assert (r.why, r.fix, r.metric) == ("x", "", "m")


def test_validation_statuses(spark):
    calls = spark.createDataFrame(
        [
            (1, "A", 10, 1.0, "s", 1.0, "observed", [], "WHY: a\nFIX: b\nMETRIC: c", None),
            (2, "A", 10, 1.0, "s", 1.0, "observed", ["x"], "WHY: a\nFIX: b", None),
            (3, "A", 10, 1.0, "s", 1.0, "observed", ["x"], None, "timeout"),
            (4, None, 10, 1.0, "s", 1.0, "observed", None, "WHY: a\nFIX: b\nMETRIC: c", None),
        ],
        "call_id bigint, channel string, n bigint, activation_rate double, drop_step string, drop_pct double, "
        "tier string, evidence_bullets array<string>, reply string, error string",
    )
    got = {r.call_id: r for r in validate_explanations(calls).collect()}
    assert [got[i].status for i in (1, 2, 3, 4)] == ["ok", "incomplete_reply", "call_failed", "missing_fields"]
    assert got[4].missing_fields == ["channel", "evidence_bullets"] and got[4].missing_text == "channel, evidence_bullets"
    assert got[1].missing_text is None


def stub_model(prompt):
    """A made-up model for the test: fails for one cohort, leaves out METRIC for another."""
    if "Cohort (acquisition channel): B" in prompt:
        raise TimeoutError("no answer")
    lines = ["WHY: slow step", "FIX: shorter form"]
    if "Cohort (acquisition channel): C" not in prompt:
        lines.append("METRIC: completion")
    return "\n".join(lines)


def test_batch_records_failures_per_cohort(spark, tmp_path):
    # Python workers may not have this repository on their path; ship the
    # made-up model and the batch helpers by value.
    import sys

    import funnelscope.explain.batch
    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    cloudpickle.register_pickle_by_value(funnelscope.explain.batch)
    rows = cohort("A", {6: 30, 2: 30}, cohort_week="2026-09-07") + cohort("B", {6: 10, 1: 50}) + cohort("C", {3: 5})
    m = merchant_rows(spark, rows)
    counts = merchant_counts(m)
    prompts = build_prompts(cohort_insights(m, counts, FUNNEL), counts, FUNNEL)
    p = {r.channel: r for r in prompts.collect()}
    assert (p["A"].tone, p["C"].tone) == ("confident", "low_confidence")
    for needle in ("A", "60", "observed", '"signup":100.0', "store_launched", "WHY:", "FIX:", "METRIC:"):
        assert needle in p["A"].prompt
    out = {r.channel: r for r in explain_cohorts(prompts, stub_model, str(tmp_path), parallelism=2).collect()}
    assert out["B"].error.startswith("TimeoutError") and out["B"].why is None
    assert (out["A"].why, out["A"].metric, out["A"].error) == ("slow step", "completion", None)
    assert out["C"].metric is None
    saved = {r.channel for r in load_explanations(spark, str(tmp_path)).collect()}
    assert saved == {"A", "C"}


def test_prompt_tone_follows_tier(spark):
    from funnelscope.explain import TONES
    assert {t for t, _ in TONES.values()} == {"confident", "hypothesis", "low_confidence"}
    with pytest.raises(KeyError):
        TONES["unknown"]


def test_latest_reply_per_channel(spark):
    from datetime import datetime

    from funnelscope.explain import latest_explanations
    t1, t2 = datetime(2026, 10, 1, 8), datetime(2026, 10, 2, 8)
    calls = spark.createDataFrame(
        [
            (1, "A", t2, "WHY: older id"), (2, "A", t2, "WHY: same time, larger id"), (3, "A", t1, "WHY: earlier"),
            (4, "A", t2, None),                      # unanswered: never chosen
            (5, "B", None, "WHY: no time, small id"), (6, "B", None, "WHY: no time, larger id"),
            (7, None, t2, "WHY: no channel"),
        ],
        "call_id bigint, channel string, requested_at timestamp, reply string",
    )
    got = {r.channel: r.why for r in latest_explanations(calls).collect()}
    assert got == {"A": "same time, larger id", "B": "no time, larger id"}


def test_dashboard_cohorts_fail_one_by_one(spark, tmp_path):
    import funnelscope.explain.batch
    from pyspark import cloudpickle

    from funnelscope.explain.dashboard import explain_dashboard
    cloudpickle.register_pickle_by_value(funnelscope.explain.batch)

    def model(prompt):  # made-up replies, one kind per channel
        if "Channel: Down" in prompt:
            raise TimeoutError("no answer")
        return {"Short": "WHY: a", "Blank": "WHY: a\nFIX:\nMETRIC: c"}.get(prompt.split("\n")[0][9:], "WHY: a\nFIX: b\nMETRIC: c")

    rows = [(c, 60, 37.5, "add_product", 12.5, "observed", ["Steady for weeks.", "Worse than others."])
            for c in ("Down", "Short", "Blank", "Fine")]
    rows.append(("New 100%", 3, 0.0, "signup", 100.0, "needs_validation", []))
    card = spark.createDataFrame(rows, "channel string, n long, activation_rate double, worst_step string, "
                                       "worst_drop double, evidence_tier string, bullets array<string>")
    got = {r.channel: r for r in explain_dashboard(card, model, str(tmp_path), parallelism=2).collect()}
    assert {c: (r.why, r.fix, r.metric) for c, r in got.items()} == {
        "Down": ("⚠ TimeoutError: no answer", "—", "—"), "Short": ("⚠ The reply lacks FIX, METRIC", "—", "—"),
        "Blank": ("a", "", "c"), "Fine": ("a", "b", "c"), "New 100%": ("a", "b", "c")}
    assert all(x in got["Fine"].prompt for x in ("60", "37.5", "add_product", "12.5", "Steady for weeks.", "Worse than others."))
    assert "low-confidence" in got["New 100%"].prompt
