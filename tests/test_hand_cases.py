"""Threshold, tie and NULL rules checked on tiny hand-built tables."""

import pytest
from pyspark.sql import functions as F

from funnelscope.config import ONBOARDING_FUNNEL as FUNNEL
from funnelscope.operators import evidence, kpis, opportunity, segments, trends
from funnelscope.operators import funnel as fn
from funnelscope.operators.common import merchant_counts
from funnelscope.plans import insights
from tests.builders import cohort, counts_of, merchant_rows


def one(df):
    rows = df.collect()
    assert len(rows) == 1, rows
    return rows[0]


def by_key(df, key):
    return {r[key]: r for r in df.collect()}


def test_one_in_sixteen_rounds_differently_per_dialect(spark):
    c = counts_of(spark, cohort("A", {1: 1, 0: 15}))
    assert by_key(fn.funnel_pipeline(c, FUNNEL).filter("step_order = 1"), "channel")["A"].pct == 6.2
    assert by_key(fn.funnel_dashboard(c, FUNNEL).filter("step_order = 1"), "channel")["A"].pct == 6.3


def test_medians_of_one_two_three_ten(spark):
    m = merchant_rows(spark, [{"channel": "A", "steps_completed": 6, "days_to_activate": d} for d in (1.0, 2.0, 3.0, 10.0)])
    assert by_key(kpis.median_days(m), "scope")["overall"].median == 2.5
    assert by_key(kpis.median_days_dashboard(m), "scope")["overall"].median == 3.0
    odd = merchant_rows(spark, [{"channel": "B", "steps_completed": 6, "days_to_activate": d} for d in (5.0, 1.0, 3.0)])
    assert by_key(kpis.median_days(odd), "scope")["overall"].median == 3.0
    none = merchant_rows(spark, [{"channel": "C", "steps_completed": 2}])
    rows = by_key(kpis.median_days(none), "scope")
    assert rows["overall"].median is None and rows["overall"].value_count == 0
    assert rows["channel"].channel == "C" and rows["channel"].median is None


HUNDRED = {1: 40, 2: 10, 3: 10, 4: 30, 6: 10}  # reached: 100, 60, 50, 40, 10, 10


def test_biggest_drop_and_worst_step_disagree(spark):
    c = counts_of(spark, cohort("A", HUNDRED))
    big = one(fn.biggest_drop(c, FUNNEL))
    assert (big.biggest_drop_step, big.drop_percentage) == ("verify_email", 40.0)
    worst = one(fn.worst_step(c, FUNNEL))
    assert (worst.worst_step, worst.worst_drop) == ("connect_payment", 75.0)


def test_earliest_step_wins_ties(spark):
    # reached 100, 50, 25, 0: drop rates 50, 50, 100 -> worst is the third step; points 50, 25, 25.
    c = counts_of(spark, cohort("A", {1: 50, 2: 25, 3: 25}))
    assert one(fn.worst_step(c, FUNNEL)).worst_step == "add_first_product"
    c2 = counts_of(spark, cohort("A", {1: 50, 2: 25, 3: 25, 6: 0}))
    assert one(fn.biggest_drop(c2, FUNNEL)).biggest_drop_step == "verify_email"


def test_step_losses_and_reached_add_up(spark):
    c = counts_of(spark, cohort("A", HUNDRED) + cohort("B", {0: 3, 6: 2}))
    rates = fn.step_drop_rates(c, FUNNEL)
    totals = rates.groupBy("channel").agg(F.sum("dropped").alias("lost")).collect()
    reached = by_key(fn.funnel_pipeline(c, FUNNEL).filter("step_order = 6"), "channel")
    for r in totals:
        assert r.lost + reached[r.channel].reached == reached[r.channel].n


def grid(spark, cells):
    return spark.createDataFrame(cells, "week string, channel string, merchants bigint, rate double")


@pytest.mark.parametrize("rates,expected", [
    ((40.0, 54.0), []),            # exactly 35% is no spike
    ((40.0, 55.0), ["rise"]),
    ((0.0, 50.0), []),             # a zero start is never a spike
    ((60.0, 30.0), ["drop"]),
])
def test_spike_threshold(spark, rates, expected):
    g = grid(spark, [("w1", "A", 10, rates[0]), ("w2", "A", 10, rates[1])])
    assert [r.direction for r in trends.detect_spikes_dashboard(g).collect()] == expected


def test_empty_cell_suppresses_comparisons(spark):
    g = grid(spark, [("w1", "A", 10, 40.0), ("w2", "A", 0, None), ("w3", "A", 10, 10.0),
                     ("w1", "B", 10, 40.0), ("w2", "B", 10, 40.0), ("w3", "B", 10, 40.0)])
    assert trends.detect_spikes(g).count() == 0


def test_week_over_week_counts_empty_cell_as_zero(spark):
    g = grid(spark, [("w1", "A", 5, 40.0), ("w1", "B", 5, 60.0), ("w2", "A", 5, 50.0), ("w2", "B", 0, None)])
    r = one(trends.week_over_week_delta(g))
    assert (r.last_week, r.previous_week, r.delta_points) == ("w2", "w1", -25.0)
    single = one(trends.week_over_week_delta(grid(spark, [("w1", "A", 5, 40.0)])))
    assert (single.last_week, single.previous_week, single.delta_points) == ("w1", None, None)


def two_weeks(activated_first, activated_second, n=25):
    rows = []
    for week, act in (("2026-09-07", activated_first), ("2026-09-14", activated_second)):
        rows += [{"channel": "A", "cohort_week": week, "steps_completed": 6 if i < act else 2} for i in range(n)]
    return rows


def test_tiers_disagree_on_volatility(spark):
    c = counts_of(spark, two_weeks(10, 15))  # weekly rates 40 and 60
    assert one(evidence.evidence_tier(c)).evidence_tier == "hypothesis"
    assert one(evidence.evidence_tier_dashboard(c)).evidence_tier == "observed"


def test_tiers_disagree_on_zero_rates(spark):
    c = counts_of(spark, two_weeks(0, 0))
    assert one(evidence.evidence_tier(c)).evidence_tier == "observed"
    assert one(evidence.evidence_tier_dashboard(c)).evidence_tier == "hypothesis"


def test_small_cohort_needs_validation(spark):
    c = counts_of(spark, cohort("A", {6: 49}, cohort_week="2026-09-07"))
    assert one(evidence.evidence_tier(c)).evidence_tier == "needs_validation"


def test_no_week_anywhere_is_a_dashboard_hypothesis(spark):
    c = counts_of(spark, cohort("A", {6: 60}))
    assert one(evidence.evidence_tier_dashboard(c)).evidence_tier == "hypothesis"
    assert one(evidence.evidence_tier(c)).evidence_tier == "observed"


def test_device_share_compared_after_rounding(spark):
    rows = cohort("A", {2: 119}, device="Mobile") + cohort("A", {2: 81}, device="Desktop")
    c = counts_of(spark, rows)
    dev = one(evidence.dominant_segment(c).filter("dimension = 'device'"))
    assert (dev.value, dev.share_pct) == ("Mobile", 60)
    signals = by_key(evidence.evidence_signals(c, FUNNEL), "position")
    assert signals[2].passed and signals[2].actual == "60%"
    assert signals[3].actual == "N/A" and not signals[3].passed


def test_dominant_value_ties_go_to_smaller_text_and_share_counts_nulls(spark):
    rows = cohort("A", {1: 2}, device="b") + cohort("A", {1: 2}, device="a") + cohort("A", {1: 4})
    dev = one(evidence.dominant_segment(counts_of(spark, rows)).filter("dimension = 'device'"))
    assert (dev.value, dev.value_rows, dev.share_pct) == ("a", 2, 25)


def test_priority_stars(spark):
    # 25% drop at verify_email: High impact, Low effort.
    a = cohort("A", {1: 25, 6: 75})
    # 10% drop at store_launched (no effort given, so Medium): Low impact.
    b = cohort("B", {5: 10, 6: 90})
    scores = by_key(opportunity.priority_score(counts_of(spark, a + b), FUNNEL), "channel")
    assert (scores["A"].impact, scores["A"].effort, scores["A"].priority) == ("High", "Low", 5)
    assert (scores["B"].impact, scores["B"].effort, scores["B"].priority) == ("Low", "Medium", 1)


def test_channel_and_total_opportunity(spark):
    rows = cohort("A", {6: 20, 2: 80}) + cohort("B", {6: 60, 2: 40})
    c = counts_of(spark, rows)
    opp = by_key(opportunity.channel_opportunity(c), "channel")
    assert (opp["A"].expected_merchants, opp["A"].expected_gmv, opp["A"].potential_lift) == (20, 7000, 20.0)
    assert (opp["B"].expected_merchants, opp["B"].expected_gmv, opp["B"].potential_lift) == (0, 0, 0.0)
    total = one(opportunity.total_opportunity(c))
    assert (total.total, total.opportunity_merchants, total.opportunity_gmv) == (200, 0, 0)


def test_segment_tiers(spark):
    # At the verify_email step: baseline 50 of 250 = 20%; devices at 30%, 17% and 21%.
    rows = (cohort("A", {1: 3, 2: 7}, device="a") + cohort("A", {1: 17, 2: 83}, device="b")
            + cohort("A", {1: 21, 2: 79}, device="c") + cohort("A", {1: 9, 2: 31}))
    seg = segments.segment_anomaly(counts_of(spark, rows), FUNNEL).filter("step_order = 2 AND dimension = 'device'")
    tiers = by_key(seg, "value")
    assert (tiers["a"].tier, tiers["b"].tier, tiers["c"].tier) == ("abnormal", "elevated", "normal")
    assert (tiers["a"].rank, tiers["c"].rank, tiers["b"].rank) == (1, 2, 3)
    top = one(segments.top_abnormal_segment(counts_of(spark, rows), FUNNEL).filter("step_order = 2"))
    assert (top.value, top.rate_shown, top.baseline_shown, top.ratio) == ("a", 30.0, 20.0, 1.5)


def test_negative_delta_rounds_half_up(spark):
    # 19 of 100 drop against a baseline of 21.25% (delta -2.25) shows -2.2.
    rows = cohort("A", {1: 19, 2: 81}, device="x") + cohort("A", {1: 66, 2: 234})
    seg = one(segments.segment_anomaly(counts_of(spark, rows), FUNNEL).filter("step_order = 2"))
    assert seg.delta_shown == -2.2


def test_benchmark_alert_boundary(spark):
    rows = cohort("A", {6: 300, 2: 700}, cohort_week="2026-09-07") + cohort("B", {6: 299, 2: 701}, cohort_week="2026-09-07")
    al = insights.alerts(counts_of(spark, rows), FUNNEL).filter("type = 'warning'").collect()
    assert [(a.channel, a.text) for a in al] == [("B", "B is 5.1 pts below the industry benchmark")]


def test_abandonment_of_an_empty_funnel(spark):
    c = counts_of(spark, cohort("A", {6: 5}))
    r = one(fn.abandonment_share(c, FUNNEL))
    assert (r.top_step, r.top_lost, r.total_lost, r.top_share_pct) == ("signup", 0, 0, 0)


def test_filter_keeps_missing_segments(spark):
    m = merchant_rows(spark, [
        {"channel": "Organic", "device": None}, {"channel": "Organic", "device": "Mobile"},
        {"channel": "Organic", "device": "Tablet"}, {"channel": "Other", "device": "Mobile"},
    ])
    kept = segments.filter_segments(m)
    assert sorted((r.device or "-") for r in kept.collect()) == ["-", "Mobile"]
    with pytest.raises(ValueError):
        segments.filter_segments(m, channels=[])


def test_empty_table_rules(spark):
    m = merchant_rows(spark, [])
    counts = merchant_counts(m)
    assert insights.executive_summary(m, counts, FUNNEL).count() == 0
    assert kpis.overall_kpis_dashboard(m, counts).count() == 0
    r = one(fn.abandonment_share(counts, FUNNEL))
    assert (r.top_step, r.total_lost, r.top_share_pct) == ("signup", 0, 0)
    t = one(opportunity.total_opportunity(counts))
    assert (t.total, t.opportunity_merchants, t.opportunity_gmv) == (0, 0, 0)
    w = one(trends.week_over_week_delta(trends.weekly_activation_dashboard(counts)))
    assert (w.last_week, w.previous_week, w.delta_points) == (None, None, None)
