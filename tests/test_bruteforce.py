"""Funnel figures on random small tables against a plain-Python computation."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from funnelscope.config import ONBOARDING_FUNNEL as FUNNEL
from funnelscope.operators import funnel as fn
from tests.builders import counts_of

K = FUNNEL.size
CHANNELS = ("A", "B", "C")

tables = st.lists(
    st.tuples(st.sampled_from(CHANNELS), st.integers(min_value=0, max_value=K)),
    min_size=1, max_size=60,
)


def reached(rows, channel, s):
    return sum(1 for c, p in rows if c == channel and p >= s)


def expected(rows):
    out = {}
    for ch in {c for c, _ in rows}:
        n = reached(rows, ch, 0)
        r = [reached(rows, ch, s) for s in range(K + 1)]
        pct = [_even1(x / n * 100) for x in r]
        drops = [(r[s - 1] - r[s]) / r[s - 1] * 100 if r[s - 1] else 0.0 for s in range(1, K + 1)]
        worst = max(range(2, K + 1), key=lambda s: (drops[s - 1], -s))
        points = [pct[s - 1] - pct[s] for s in range(1, K + 1)]
        big = max(range(2, K + 1), key=lambda s: (points[s - 1], -s))
        out[ch] = {"n": n, "reached": r[1:], "pct": pct[1:], "drops": drops, "worst": worst,
                   "worst_drop": drops[worst - 1], "big": big, "big_points": _even1(points[big - 1])}
    return out


def _even1(x):
    # Half-to-even at one decimal on the double, as rint(x * 10) / 10.
    y = x * 10
    f = math.floor(y)
    d = y - f
    r = f + 1 if d > 0.5 or (d == 0.5 and f % 2 == 1) else f
    return r / 10


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=tables)
def test_funnel_results_match_brute_force(spark, rows):
    counts = counts_of(spark, [{"channel": c, "steps_completed": p} for c, p in rows])
    want = expected(rows)
    for r in fn.funnel_pipeline(counts, FUNNEL).collect():
        w = want[r.channel]
        assert (r.n, r.reached, r.pct) == (w["n"], w["reached"][r.step_order - 1], w["pct"][r.step_order - 1])
    for r in fn.step_drop_rates(counts, FUNNEL).collect():
        assert math.isclose(r.drop_rate, want[r.channel]["drops"][r.step_order - 1], abs_tol=1e-9)
    for r in fn.worst_step(counts, FUNNEL).collect():
        w = want[r.channel]
        assert r.worst_step == FUNNEL.keys[w["worst"] - 1] and math.isclose(r.worst_drop, w["worst_drop"], abs_tol=1e-9)
    for r in fn.biggest_drop(counts, FUNNEL).collect():
        w = want[r.channel]
        assert (r.biggest_drop_step, r.drop_percentage) == (FUNNEL.keys[w["big"] - 1], w["big_points"])
    lost = [0] + [max(sum(1 for _, p in rows if p >= s - 1) - sum(1 for _, p in rows if p >= s), 0)
                  for s in range(2, K + 1)]
    top = max(range(1, K + 1), key=lambda s: (lost[s - 1], -s))
    share = math.floor(lost[top - 1] / sum(lost) * 100 + 0.5) if sum(lost) else 0
    got = fn.abandonment_share(counts, FUNNEL).collect()[0]
    assert (got.top_step, got.top_lost, got.total_lost, got.top_share_pct) == (
        FUNNEL.keys[top - 1], lost[top - 1], sum(lost), share)
