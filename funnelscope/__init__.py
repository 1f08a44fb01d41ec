"""funnelscope: conversion-funnel and cohort analytics on Spark.

Turns an onboarding event log or loosely formatted merchant exports into one
row per merchant, then computes funnels, drop-offs, weekly trends and spikes,
evidence tiers, segment drill-downs, priorities, revenue opportunity, alerts
and summaries, and batches explanation requests to a caller-supplied language
model.  Every operator is a DataFrame-to-DataFrame function; see ``jobs`` for
ready-made jobs over a folder of tables.
"""

from funnelscope.config import (
    LOOKBACK_WEEKS,
    ONBOARDING_FUNNEL,
    Assumptions,
    Funnel,
    Step,
    Thresholds,
)

__all__ = ["Assumptions", "Funnel", "LOOKBACK_WEEKS", "ONBOARDING_FUNNEL", "Step", "Thresholds"]
