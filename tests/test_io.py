"""Round trips of the sinks and sources."""

from pyspark.sql import functions as F


def test_canonical_merchants_casts_by_name(spark):
    from funnelscope.sources import canonical_merchants
    raw = spark.createDataFrame(
        [(3, "u", "A", 1, "2026-09-07", "none", 2.0)],
        "steps_completed int, user_id string, channel string, activated int, cohort_week string, "
        "last_completed_step string, days_to_activate float",
    )
    r = canonical_merchants(raw).collect()[0]
    assert (r.user_id, r.channel, r.steps_completed, r.activated, r.days_to_activate) == ("u", "A", 3, True, 2.0)
    assert canonical_merchants(raw.withColumn("activated", F.lit(2))).collect()[0].activated is False
