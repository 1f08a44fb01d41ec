"""Weekly activation trends: dense week-by-channel grids, volatility and spikes.

A channel's missing week must suppress the comparison into and out of it, so
spikes are computed on a *dense* grid (every week seen in any channel, for
every channel) rather than with ``lag`` over the sparse cells.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelscope.config import Thresholds
from funnelscope.functions import half_even_1, non_empty, percent, shown_rate, week_bucket
from funnelscope.operators.common import WEIGHT, channels_of, weighted

# Output column names of the pivoted weekly matrix, mapped to channel texts.
DEFAULT_MATRIX_CHANNELS = {
    "paid_social": "Paid Social",
    "search_ads": "Search Ads",
    "organic": "Organic",
    "partner_referral": "Partner Referral",
    "marketplace_app": "Marketplace App",
    "affiliate": "Affiliate",
    "podcast_promo": "Podcast Promo",
}


def _week_cells(counts: DataFrame, week: Column) -> DataFrame:
    """Merchants and activated merchants per (week, channel), weeks not NULL."""
    return (
        counts.withColumn("week", week)
        .filter(F.col("week").isNotNull())
        .groupBy("week", "channel")
        .agg(F.sum(WEIGHT).alias("merchants"), weighted(F.col("activated")).alias("activated"))
    )


def _sorted_weeks(cells: DataFrame) -> Column:
    """All distinct weeks of the cells, ascending as text, as a scalar array.

    The array holds one entry per calendar week, so it stays small however
    many merchants there are.
    """
    per_week = cells.groupBy("week").agg(F.sum("merchants").alias("_rows"))
    return per_week.agg(F.sort_array(F.collect_list("week")).alias("weeks")).scalar()


def _dense_grid(cells: DataFrame, channels: DataFrame) -> DataFrame:
    """Every (week, channel) pair of the given channels and the cells' weeks."""
    grid = channels.select("channel", F.explode(_sorted_weeks(cells)).alias("week"))
    return grid.join(cells, ["week", "channel"], "left").select(
        "week", "channel",
        F.coalesce("merchants", F.lit(0)).alias("merchants"),
        F.coalesce("activated", F.lit(0)).alias("activated"),
    )


def weekly_activation(counts: DataFrame) -> DataFrame:
    """Pipeline grid: unrounded activation % per cohort week (as given) and channel.

    Rows without a week are left out; the grid holds the channels that have a
    week.  An empty cell has 0 merchants and a NULL rate.
    """
    cells = _week_cells(counts, F.col("cohort_week"))
    grid = _dense_grid(cells, channels_of(cells, weight="merchants"))
    return grid.select(
        "week", "channel", "merchants",
        percent(F.col("activated"), F.col("merchants")).alias("rate"),
    )


def weekly_activation_dashboard(counts: DataFrame, snap_weeks: bool = True) -> DataFrame:
    """Dashboard grid: Monday weeks, every channel of the table, rates rounded halves up.

    With ``snap_weeks`` the cohort week is snapped to its Monday (labels stay
    as they are); pass ``False`` for weeks that were bucketed on ingest.
    """
    week = week_bucket(F.col("cohort_week")) if snap_weeks else F.col("cohort_week")
    cells = _week_cells(counts, week)
    grid = _dense_grid(cells, channels_of(counts))
    return grid.select(
        "week", "channel", "merchants",
        shown_rate(F.col("activated"), F.col("merchants")).alias("rate"),
    )


def weekly_matrix(grid: DataFrame, channels: Mapping[str, str] = DEFAULT_MATRIX_CHANNELS) -> DataFrame:
    """The weekly grid with one row per week and one column per named channel.

    ``channels`` maps output column names to channel texts; giving them lets
    ``pivot`` skip the job that would otherwise discover the values.
    ``position`` is the week's 1-based rank in ascending text order.
    """
    texts = list(channels.values())
    wide = grid.groupBy("week").pivot("channel", texts).agg(F.first("rate"))
    position = F.array_position(_sorted_weeks(grid), F.col("week")).cast("int")
    return wide.select(
        "week", position.alias("position"),
        *[F.col(f"`{text}`").alias(name) for name, text in channels.items()],
    )


def weekly_volatility(grid: DataFrame, channels: DataFrame, by: Sequence[str] = ("channel",)) -> DataFrame:
    """Pipeline coefficient of variation of unrounded weekly rates per channel, or per cohort ``by``.

    Sample standard deviation over the mean; 0 when the mean is 0; NULL with
    fewer than two weeks.  ``channels`` lists every channel to report.
    """
    stats = grid.filter(F.col("rate").isNotNull()).groupBy(*by).agg(
        F.count(F.lit(1)).alias("weeks"),
        F.avg("rate").alias("mean"),
        F.stddev_samp("rate").alias("sd"),
    )
    out = channels.join(stats, list(by), "left")
    weeks = F.coalesce("weeks", F.lit(0))
    cv = (
        F.when(F.col("mean") == 0, F.lit(0.0))
        .when(weeks < 2, F.lit(None).cast("double"))
        .otherwise(F.col("sd") / F.col("mean"))
    )
    return out.select(*by, weeks.alias("weeks"), "mean", cv.alias("cv"))


def weekly_volatility_dashboard(grid: DataFrame, channels: DataFrame) -> DataFrame:
    """Dashboard coefficient of variation of rounded weekly rates per channel.

    Population standard deviation over the mean; the mean is 0 without weeks
    and the coefficient is exactly 1 when the mean is 0.
    """
    stats = grid.filter(F.col("rate").isNotNull()).groupBy("channel").agg(
        F.count(F.lit(1)).alias("weeks"),
        F.avg("rate").alias("mean"),
        F.stddev_pop("rate").alias("sd"),
    )
    out = channels.join(stats, "channel", "left")
    mean = F.coalesce("mean", F.lit(0.0))
    cv = F.when(mean == 0, F.lit(1.0)).otherwise(F.col("sd") / mean)
    return out.select(
        "channel", F.coalesce("weeks", F.lit(0)).alias("weeks"), mean.alias("mean"), cv.alias("cv")
    )


def _spikes(grid: DataFrame, thresholds: Thresholds, show) -> DataFrame:
    prev = F.lag("rate").over(Window.partitionBy("channel").orderBy("week"))
    moves = grid.select("channel", "week", prev.alias("prev"), F.col("rate").alias("cur"))
    spike = (
        F.col("prev").isNotNull() & F.col("cur").isNotNull() & (F.col("prev") > 0)
        & (F.abs(F.col("cur") - F.col("prev")) / F.col("prev") > thresholds.spike_change)
    )
    return moves.filter(spike).select(
        "channel", "week",
        show(F.col("prev")).alias("from_rate"),
        show(F.col("cur")).alias("to_rate"),
        F.when(F.col("cur") < F.col("prev"), "drop").otherwise("rise").alias("direction"),
    )


def detect_spikes(grid: DataFrame, thresholds: Thresholds = Thresholds()) -> DataFrame:
    """Pipeline spikes on the unrounded grid; endpoints rounded half-to-even."""
    return _spikes(grid, thresholds, half_even_1)


def detect_spikes_dashboard(grid: DataFrame, thresholds: Thresholds = Thresholds()) -> DataFrame:
    """Dashboard spikes on the grid of already rounded rates."""
    return _spikes(grid, thresholds, lambda c: c)


def week_over_week_delta(grid: DataFrame) -> DataFrame:
    """Change of the mean channel rate between the two latest weeks, in points.

    A week's mean counts an empty cell as 0.  One row; with fewer than two
    weeks ``previous_week`` and ``delta_points`` are NULL.
    """
    per_week = grid.groupBy("week").agg(F.avg(F.coalesce("rate", F.lit(0.0))).alias("avg"))
    last = per_week.agg(F.max("week")).scalar()
    earlier = F.when(F.col("week") < last, F.col("week"))
    summary = per_week.agg(
        F.max("week").alias("last_week"),
        F.max(earlier).alias("previous_week"),
        F.max_by("avg", "week").alias("last_avg"),
        F.max_by(F.when(F.col("week") < last, F.col("avg")), earlier).alias("previous_avg"),
    )
    return summary.select(
        "last_week", "previous_week",
        (F.col("last_avg") - F.col("previous_avg")).alias("delta_points"),
    )


def annotate_spikes(spikes: DataFrame, notes: DataFrame) -> DataFrame:
    """Attach every note pinned to a spike's week (exact text), keeping unannotated spikes."""
    usable = notes.filter(non_empty(F.col("week")) & non_empty(F.col("label"))).select(
        "week", "note_id", "label"
    )
    return spikes.join(usable, "week", "left").select(
        "channel", "week", "from_rate", "to_rate", "direction", "note_id", "label"
    )
