"""Funnel definition, decision thresholds and business assumptions.

Every operator takes its constants from these frozen dataclasses so a team can
analyse another funnel (different steps or cohort keys) or tune a threshold
without touching the operators.  The defaults describe the six-step store
onboarding funnel.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Step:
    order: int
    key: str
    event_name: str
    label: str
    effort: int | None


@dataclass(frozen=True)
class Funnel:
    """Ordered funnel steps.  Step ``s`` (1-based) is ``steps[s - 1]``."""

    steps: tuple[Step, ...]
    # Effort assumed for a step whose effort is not given.
    default_effort: int = 2

    def __post_init__(self) -> None:
        orders = [s.order for s in self.steps]
        if orders != list(range(1, len(orders) + 1)):
            raise ValueError(f"funnel step orders must be 1..K, got {orders}")
        if len(self.steps) < 2:
            raise ValueError("a funnel needs at least two steps")

    @property
    def size(self) -> int:
        return len(self.steps)

    @property
    def keys(self) -> list[str]:
        return [s.key for s in self.steps]

    @property
    def labels(self) -> list[str]:
        return [s.label for s in self.steps]

    @property
    def event_names(self) -> list[str]:
        return [s.event_name for s in self.steps]

    def effort(self, order: int) -> int:
        e = self.steps[order - 1].effort
        return self.default_effort if e is None else e

    # -- literal renderings used inside Spark expressions -------------------

    def key_array(self) -> Column:
        """``array<string>`` of step keys in step order (index 0 is step 1)."""
        return F.array(*[F.lit(k) for k in self.keys])

    def label_of(self, step_key: Column) -> Column:
        """Label for a step key column; NULL for an unknown key."""
        m = F.create_map(*[x for s in self.steps for x in (F.lit(s.key), F.lit(s.label))])
        return F.try_element_at(m, step_key)

    def effort_of(self, step_key: Column) -> Column:
        m = F.create_map(
            *[x for s in self.steps for x in (F.lit(s.key), F.lit(self.effort(s.order)))]
        )
        return F.try_element_at(m, step_key)

    def steps_frame(self, spark: SparkSession) -> DataFrame:
        """The steps as a K-row DataFrame built from literals (no data scan)."""
        rows = [
            F.struct(
                F.lit(s.order).alias("step_order"),
                F.lit(s.key).alias("step_key"),
                F.lit(s.event_name).alias("event_name"),
                F.lit(s.label).alias("label"),
                F.lit(self.effort(s.order)).alias("effort"),
            )
            for s in self.steps
        ]
        return spark.range(1).select(F.inline(F.array(*rows)))

    @classmethod
    def from_frame(cls, steps: DataFrame, default_effort: int = 2) -> "Funnel":
        """Load a funnel definition from a ``funnel_steps`` table.

        The table is configuration, one row per step.  That its orders are
        exactly 1 to K is checked before the rows are read.
        """
        orders = steps.agg(F.count(F.lit(1)).alias("n"), F.countDistinct("step_order").alias("distinct"),
                           F.min("step_order").alias("low"), F.max("step_order").alias("high")).first()
        if not (orders["n"] == orders["distinct"] == orders["high"] and orders["low"] == 1):
            raise ValueError(f"funnel step orders must be 1..K, each once; got {orders.asDict()}")
        rows = (
            steps.select("step_order", "step_key", "event_name", "label", "effort")
            .orderBy("step_order")
            .collect()
        )
        return cls(
            tuple(
                Step(int(r.step_order), r.step_key, r.event_name, r.label,
                     None if r.effort is None else int(r.effort))
                for r in rows
            ),
            default_effort,
        )


# The six onboarding steps: order, key, event name, label, effort (1 = low,
# 3 = high; the launch step has no effort of its own).
ONBOARDING_FUNNEL = Funnel((
    Step(1, "signup", "Signup Completed", "Sign Up", 1),
    Step(2, "verify_email", "Email Verified", "Verify Email", 1),
    Step(3, "add_store_details", "Store Details Added", "Store Details", 2),
    Step(4, "add_first_product", "First Product Added", "First Product", 2),
    Step(5, "connect_payment", "Payment Connected", "Connect Payment", 3),
    Step(6, "store_launched", "Store Launched", "Launched", None),
))


@dataclass(frozen=True)
class Thresholds:
    """Decision thresholds for evidence, spikes, priority and segments."""

    min_sample: int = 50            # cohorts below this need validation
    max_cv: float = 0.25            # weekly volatility above this is a hypothesis
    spike_change: float = 0.35      # relative week-over-week move that counts as a spike
    device_share: int = 60          # % of a cohort on one device
    first_time_share: int = 55      # % of first-time sellers
    business_share: int = 40        # % of a cohort in one business type
    severity_ratio: float = 1.3     # worst-step drop over the cross-channel average
    contrast_ratio: float = 1.3     # worst channel's drop over the best channel's
    impact_high: float = 25         # worst-step drop rate for High impact
    impact_medium: float = 15       # worst-step drop rate for Medium impact
    segment_ratio: float = 1.5      # segment drop over baseline for "abnormal"
    segment_points: float = 2       # points away from baseline for "elevated"


@dataclass(frozen=True)
class Assumptions:
    """Business assumptions behind opportunity sizing and benchmarks."""

    order_value: float = 350        # sales value of one activated merchant
    target_rate: float = 40         # target activation %
    industry_rate: float = 35       # industry activation %
    benchmark_margin: float = 5     # points below industry that raise an alert


# Default lookback of the event rollup, in weeks.
LOOKBACK_WEEKS = 8

# Evidence tiers and what they read as.
OBSERVED, HYPOTHESIS, NEEDS_VALIDATION = "observed", "hypothesis", "needs_validation"

