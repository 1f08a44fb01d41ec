"""Physical plans: filters reach the scan, scans read only needed columns, no Python rows."""

import os
import re
from datetime import date

import pytest

from funnelscope import jobs
from funnelscope.operators.common import merchant_counts

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_text(df, capsys):
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def event_shuffles(df, capsys):
    """How each shuffle of rows that hold a merchant's id is dealt."""
    return re.findall(r"hashpartitioning\([^)]*user_id#[^)]*\), (\w+)", plan_text(df, capsys))


def test_count_table_scan_reads_only_needed_columns(spark, small_dir, capsys):
    counts = merchant_counts(jobs.merchants(spark, small_dir), ("channel",))
    plan = plan_text(counts, capsys)
    schema_lines = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert any("struct<channel:string,steps_completed:int,activated:int>" in line for line in schema_lines), schema_lines
    assert "partial_count" in plan


@pytest.mark.parametrize("name", ["cohort_scorecard", "executive_summary", "cohort_insights", "segment_anomaly",
                                  "normalize_export", "parse_explanations", "dashboard_upload_run"])
def test_no_python_evaluation(spark, small_dir, capsys, name):
    plan = plan_text(getattr(jobs, name)(spark, small_dir), capsys)
    assert not [n for n in PYTHON_NODES if n in plan]


@pytest.mark.parametrize("name", ["cohort_scorecard", "cohort_insights", "median_days", "overall_kpis"])
def test_composite_plans_scan_merchants_once(spark, small_dir, capsys, name):
    # The count table is written once when the job is built; in the executed
    # plan at most one scan of the merchant rows remains, for the medians
    # (whose range-partitioned counts are reused, not recomputed).
    df = getattr(jobs, name)(spark, small_dir)
    df.collect()
    plan = plan_text(df, capsys)
    final = plan.split("== Initial Plan ==")[0]
    scans = re.findall(r"Scan parquet\s+\((\d+)\)", final)
    merchant_scans = {
        i for i in scans
        if re.search(rf"^\({i}\) Scan parquet[^\n]*\n(?:[^\n]+\n)*?Location[^\n]*onboarding_merchants", plan, re.M)
    }
    assert len(merchant_scans) <= 1, final
