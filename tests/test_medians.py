"""Exact medians from distributed running counts, against a brute-force computation."""

import random

import numpy as np

from funnelscope.operators.kpis import cumulative_counts, days_medians
from tests.builders import merchant_rows


def test_running_counts_split_a_hot_key_across_tasks(spark):
    rng = random.Random(7)
    rows = [("hot", float(v), rng.randint(1, 3)) for v in rng.sample(range(10_000), 600)]
    rows += [("cold", float(v), 1) for v in (5, 1, 3)]
    rows += [("empty", None, 0)]
    df = spark.createDataFrame(rows, "key string, v double, c long")
    got = {(r.key, r.v): (r.cum, r.k) for r in cumulative_counts(df, ("key",), "v").collect()}
    for key in ("hot", "cold", "empty"):
        mine = sorted(((v, c) for k, v, c in rows if k == key), key=lambda t: (t[0] is not None, t[0]))
        total = sum(c for _, c in mine)
        running = 0
        for v, c in mine:
            running += c
            assert got[(key, v)] == (running, total)


def test_medians_match_numpy_for_fractional_values(spark):
    rng = random.Random(11)
    values = {"A": [round(rng.uniform(-5, 60), 3) for _ in range(401)],
              "B": [round(rng.uniform(0, 9), 1) for _ in range(250)]}
    rows = [{"channel": ch, "steps_completed": 6, "days_to_activate": v} for ch, vs in values.items() for v in vs]
    rows += [{"channel": "A", "steps_completed": 3}, {"channel": "C", "steps_completed": 1}]
    got = {(r.scope, r.channel): r for r in days_medians(merchant_rows(spark, rows)).collect()}
    everything = values["A"] + values["B"]
    for key, vs in [(("channel", "A"), values["A"]), (("channel", "B"), values["B"]), (("overall", None), everything)]:
        s = sorted(vs)
        assert got[key].value_count == len(vs)
        assert got[key].median == float(np.median(vs))
        assert got[key].upper_median == s[len(s) // 2]
    assert got[("channel", "C")].value_count == 0 and got[("channel", "C")].median is None


def test_an_empty_table_has_an_overall_row(spark):
    rows = days_medians(merchant_rows(spark, [{"channel": "A"}]).limit(0)).collect()
    assert [(r.scope, r.channel, r.value_count, r.median) for r in rows] == [("overall", None, 0, None)]


def test_medians_do_not_depend_on_exchange_reuse(spark):
    """Many distinct values, with and without shared shuffles."""
    values = spark.range(200_000).selectExpr(
        "'A' channel", "cast(pmod(xxhash64(id), 1000003) as double) / 1000 days_to_activate")
    want = values.selectExpr("median(days_to_activate) m").first()["m"]
    for reuse in ("true", "false"):
        spark.conf.set("spark.sql.exchange.reuse", reuse)
        try:
            got = {r.scope: r.median for r in days_medians(values).collect()}
        finally:
            spark.conf.unset("spark.sql.exchange.reuse")
        assert got == {"overall": want, "channel": want}
