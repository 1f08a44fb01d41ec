"""The merchant source switch: argument, then environment setting, then the CSV table."""

import os
from datetime import date

import pytest

from funnelscope import jobs
from funnelscope.config import Funnel
from funnelscope.sources.merchants import MERCHANT_COLUMNS, SOURCE_ENV, load_merchants
from tests.compare import diff, rows_of_spark


def test_default_is_the_csv_table(spark, small_dir, monkeypatch):
    monkeypatch.delenv(SOURCE_ENV, raising=False)
    got = jobs.load_merchants(spark, small_dir)
    assert got.columns == MERCHANT_COLUMNS
    assert got.count() == jobs.merchants(spark, small_dir).count()


def test_environment_setting_picks_the_event_rollup(spark, small_dir, monkeypatch):
    monkeypatch.setenv(SOURCE_ENV, "warehouse")
    got = jobs.load_merchants(spark, small_dir, as_of=date(2026, 12, 1))
    assert got.columns == MERCHANT_COLUMNS
    assert dict(got.dtypes)["cohort_week"] == "string"
    # The argument wins over the environment setting.
    assert jobs.load_merchants(spark, small_dir, source="csv").count() == jobs.merchants(spark, small_dir).count()


def test_unknown_source_is_an_error(spark, small_dir, monkeypatch):
    monkeypatch.delenv(SOURCE_ENV, raising=False)
    with pytest.raises(ValueError, match="unknown merchant source"):
        jobs.load_merchants(spark, small_dir, source="bigquery")


def test_merchant_csv_reader_casts_by_name(spark, tmp_path):
    from funnelscope.sources import read_merchants_csv
    # Made-up rows; the columns are deliberately in another order.
    path = os.path.join(tmp_path, "merchants.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("activated,channel,user_id,steps_completed,days_to_activate,cohort_week,last_completed_step\n")
        f.write("1,Organic,u1,6,3.5,2026-09-07,store_launched\n0,Organic,u2,2,,2026-09-07,verify_email\n")
    rows = {r.user_id: r for r in read_merchants_csv(spark, path).collect()}
    assert (rows["u1"].activated, rows["u1"].steps_completed, rows["u1"].days_to_activate) == (True, 6, 3.5)
    assert (rows["u2"].activated, rows["u2"].days_to_activate, rows["u2"].device) == (False, None, None)


def test_a_long_funnel_is_read_whole(spark):
    steps = spark.range(1, 71).selectExpr("cast(id as int) step_order", "concat('s', id) step_key",
                                          "concat('e', id) event_name", "concat('l', id) label", "1 effort")
    assert Funnel.from_frame(steps).size == 70
    with pytest.raises(ValueError):
        Funnel.from_frame(steps.union(steps.limit(1)))
