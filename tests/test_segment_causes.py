"""Launch curves, root causes and the filtered dashboard on small hand-worked tables."""

from datetime import date, datetime, timezone

from funnelscope.config import ONBOARDING_FUNNEL as FUNNEL
from funnelscope.operators.launches import launch_curves
from funnelscope.operators.root_causes import root_cause_segments
from funnelscope.plans.filtered import filtered_dashboard
from tests.builders import cohort, counts_of, merchant_rows

MONDAY = datetime(2026, 1, 5, tzinfo=timezone.utc)


def test_only_the_broadest_cause_is_named(spark):
    rows = (cohort("A", {0: 30, 6: 30}, device="Mobile", seller_type="New")       # 50 % lost at the first step
            + cohort("A", {0: 30, 6: 30}, device="Mobile", seller_type="")
            + cohort("A", {0: 5, 6: 115}, device="Desktop", seller_type="Old")
            + cohort("A", {0: 35, 6: 85}, seller_type="Old", business_type="Shop")
            + cohort("B", {0: 49}, device="Mobile") + cohort("C", {6: 90}, device="Mobile"))
    got = root_cause_segments(counts_of(spark, rows), FUNNEL).collect()
    # 100 of 360 are lost in all: Mobile at 60 of 120 explains Mobile with New, but not New by itself.
    assert sorted((r.channel, r.step_order, r.device, r.business_type, r.seller_type, r.at_risk, r.dropped) for r in got
                  if r.device) == [("A", 1, "Mobile", None, None, 120, 60)]
    assert [(r.seller_type, r.at_risk, round(r.excess, 6)) for r in got if not r.device] == [("New", 60, round(30 - 60 * 100 / 360, 6))]


def test_filtered_dashboard_keeps_emptied_channels(spark):
    rows = (cohort("Organic", {6: 30, 2: 10}, device="Mobile", cohort_week="2026-01-05", days_to_activate=4.0)
            + cohort("Organic", {6: 10}, device="", cohort_week="2026-01-12", days_to_activate=9.0)
            + cohort("Search Ads", {6: 50}, device="Desktop", cohort_week="2026-01-12"))
    other = cohort("Elsewhere", {0: 70}, device="Mobile", cohort_week="2026-01-19")
    row = filtered_dashboard(merchant_rows(spark, rows + other), FUNNEL).first()
    assert (row.total, row.activated, row.activation_rate, row.worst_channel, row.median_days) == (50, 40, 80.0, "Search Ads", 4.0)
    assert row.wow_delta == (100.0 + 0) / 2 - (75.0 + 0) / 2
    assert (row.top_abandon_step, row.top_abandon_pct) == (FUNNEL.steps[2].key, 100)
    assert any(t.startswith("Search Ads needs more data") and "n=0" in t for t in row.alerts)
    assert row.alerts == sorted(row.alerts) and not any("Elsewhere" in t for t in row.alerts)
    assert row == filtered_dashboard(merchant_rows(spark, rows), FUNNEL).first()
    assert filtered_dashboard(merchant_rows(spark, other), FUNNEL).count() == 0
