"""Explanations of cohorts by a caller-supplied language model.

Prompts are built from cohort aggregates only (never merchant rows), calls
run in parallel inside Spark tasks with failures recorded per cohort, and
replies are parsed into WHY / FIX / METRIC parts with column expressions.
"""

from funnelscope.explain.prompts import TONES, build_prompts
from funnelscope.explain.replies import (
    latest_explanations,
    parse_explanations,
    parse_reply,
    validate_explanations,
)
from funnelscope.explain.batch import explain_cohorts

__all__ = [
    "TONES", "build_prompts", "explain_cohorts", "latest_explanations",
    "parse_explanations", "parse_reply", "validate_explanations",
]
