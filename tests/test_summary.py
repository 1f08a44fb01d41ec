"""The stored channel summary against the merchant rows it stands for."""

import os

import pytest
from pyspark.sql import functions as F

from funnelscope import jobs
from funnelscope.config import ONBOARDING_FUNNEL as FUNNEL
from funnelscope.plans.summary import add_export, channel_summary, results_of, stored_summary
from tests.builders import cohort, merchant_rows
from tests.compare import diff, rows_of_spark


def test_summary_lists_each_count(spark):
    rows = cohort("A", {6: 2, 1: 1}, cohort_week="2026-01-07", device="phone", days_to_activate=3.0)
    rows += cohort("A", {0: 1}, cohort_week=" W1 ", device="") + cohort("B", {2: 1})
    got = {r.channel: r for r in channel_summary(merchant_rows(spark, rows), FUNNEL).collect()}
    a, b = got["A"], got["B"]
    assert (a.merchants, a.activated, a.reached) == (4, 2, [3, 2, 2, 2, 2, 2])
    assert [tuple(w) for w in a.weeks] == [("2026-01-05", 3, 2), ("W1", 1, 0)]
    assert [tuple(s) for s in a.segments] == [("device", "phone", 3, [3, 2, 2, 2, 2, 2])]
    assert [tuple(d) for d in a.days] == [(3.0, 3)]
    assert (b.merchants, b.reached, b.weeks, b.segments, b.days) == (1, [1, 1, 0, 0, 0, 0], [], [], [])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_exports_add_up_and_give_the_dashboard(spark, data_root, tmp_path, folder):
    tables, place = os.path.join(data_root, folder), str(tmp_path / "summary")
    merchants, funnel = jobs.merchants(spark, tables), jobs.funnel_def(spark, tables)
    with pytest.raises(FileNotFoundError):
        stored_summary(spark, place)
    parts = F.pmod(F.xxhash64("user_id"), F.lit(2))
    add_export(merchants.filter(parts == 0), funnel, place)
    summary = add_export(merchants.filter(parts == 1), funnel, place)
    assert not diff(rows_of_spark(summary), rows_of_spark(channel_summary(merchants, funnel)))
    results = results_of(summary, funnel)
    for got, want in ((results.scorecard, jobs.cohort_scorecard), (results.summary, jobs.executive_summary),
                      (results.alerts, jobs.alerts)):
        assert not diff(rows_of_spark(got), rows_of_spark(want(spark, tables)))
