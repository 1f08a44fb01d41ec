"""Invariants that hold on any input: checked on the real tables."""

import os
from datetime import date

from pyspark.sql import functions as F

from funnelscope import jobs
from funnelscope.config import ONBOARDING_FUNNEL as FUNNEL
from tests.compare import diff, rows_of_spark


def test_funnels_never_rise_and_losses_add_up(spark, odd_dir):
    pct = {(r.channel, r.step_order): r for r in jobs.funnel(spark, odd_dir).collect()}
    for (channel, step), r in pct.items():
        if step > 1:
            assert r.pct <= pct[(channel, step - 1)].pct and r.reached <= pct[(channel, step - 1)].reached
    lost = jobs.step_drop_rates(spark, odd_dir).groupBy("channel").agg(F.sum("dropped").alias("lost")).collect()
    for r in lost:
        last = pct[(r.channel, FUNNEL.size)]
        assert r.lost + last.reached == last.n


def test_ingest_counts_add_up(spark, odd_dir):
    report = jobs.ingest_report(spark, odd_dir).collect()
    assert all(r.used_rows + r.skipped_rows == r.total_rows for r in report)
    assert sum(r.total_rows for r in report) == jobs.read_export_csv(spark, odd_dir).count()
    assert sum(r.used_rows for r in report) == jobs.normalize_export(spark, odd_dir).count()


def test_scorecard_and_insights_cover_every_channel(spark, odd_dir):
    channels = {r.channel for r in jobs.merchants(spark, odd_dir).select("channel").distinct().collect()}
    assert {r.channel for r in jobs.cohort_scorecard(spark, odd_dir).collect()} == channels
    assert {r.channel for r in jobs.cohort_insights(spark, odd_dir).collect()} == channels
