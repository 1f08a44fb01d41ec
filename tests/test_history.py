"""Replayed weekly runs, waiting times, the log audit and spike drivers on small made-up logs."""

import math
import random
from datetime import datetime, timezone

import pytest

from funnelscope.config import ONBOARDING_FUNNEL as FUNNEL
from funnelscope.operators import audit, drivers, waiting
from funnelscope.operators.funnel import funnel_pipeline
from funnelscope.plans.history import weekly_report_history
from funnelscope.plans.insights import cohort_insights
from tests.builders import cohort, counts_of

START = datetime(2026, 1, 5, tzinfo=timezone.utc)  # a Monday


def test_contributions_add_up_to_the_channels_change(spark):
    week = lambda monday, **n: [r for device, (lost, won) in n.items() for r in cohort(
        "A", {1: lost, 6: won}, device=None if device == "none" else device, cohort_week=monday)]
    rows = week("2026-01-05", phone=(10, 10), desk=(5, 5)) + week("2026-01-14", phone=(38, 2), desk=(10, 10), none=(3, 0))
    got = {(r.dimension, r.value): r for r in drivers.spike_drivers(counts_of(spark, rows)).collect()}
    change = 100 * (12 / 63 - 0.5)
    assert {(r.week, r.direction) for r in got.values()} == {("2026-01-12", "drop")}
    for dimension in ("device", "business_type", "seller_type"):
        assert math.isclose(sum(r.contribution for (d, _), r in got.items() if d == dimension), change)
    assert got["device", "desk"].contribution == 0.0  # activates at the earlier rate in both weeks
    assert math.isclose(got["device", "phone"].contribution, 100 * (2 - 0.5 * 40) / 63)
    assert (got["device", None].merchants_before, got["device", None].merchants_after) == (0, 3)


def test_cohort_percent_is_rounded_from_the_double(spark):
    counts = counts_of(spark, cohort("A", {1: 23, 0: 57}, device="phone"))
    row = funnel_pipeline(counts, FUNNEL, ("channel", "device")).filter("step_order = 1").first()
    assert (row.reached, row.n, row.pct) == (23, 80, 28.7)
