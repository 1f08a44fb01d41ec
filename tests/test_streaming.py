"""The streamed merchant table equals the batch rollup, across restarts and replays."""

import glob
import os
import shutil
from datetime import date

import pytest

from funnelscope.config import ONBOARDING_FUNNEL as FUNNEL
from funnelscope.plans.insights import cohort_insights
from funnelscope.streaming import MerchantRefresh
from tests.compare import diff, rows_of_spark


def deliver(files, inbox, names):
    for f, name in zip(files, names):
        shutil.copy(f, os.path.join(inbox, name))


def test_refresh_before_any_event_is_empty(spark, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    refresh = MerchantRefresh(spark, str(inbox), str(tmp_path / "state"), FUNNEL, buckets=2)
    table = refresh.merchant_table()
    assert table.count() == 0 and "days_to_activate" in table.columns
