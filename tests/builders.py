"""Small merchant tables built row by row for tests."""

from __future__ import annotations

from funnelscope.operators.common import merchant_counts
from funnelscope.sources.merchants import MERCHANT_SCHEMA


def merchant_rows(spark, rows):
    """Canonical merchant rows from dicts; missing fields are NULL, activation follows the steps."""
    full = []
    for r in rows:
        r = dict(r)
        r.setdefault("steps_completed", 0)
        r.setdefault("activated", r["steps_completed"] >= 6)
        full.append(tuple(r.get(f.name) for f in MERCHANT_SCHEMA.fields))
    return spark.createDataFrame(full, MERCHANT_SCHEMA)


def cohort(channel, steps_counts, **extra):
    """Rows of one channel: ``steps_counts`` maps steps completed to a number of merchants."""
    out = []
    for steps, k in steps_counts.items():
        out.extend([{"channel": channel, "steps_completed": steps, **extra}] * k)
    return out


def counts_of(spark, rows):
    return merchant_counts(merchant_rows(spark, rows))
