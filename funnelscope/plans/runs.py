"""End-to-end runs: the weekly batch from raw events and the dashboard over an upload."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from funnelscope.config import LOOKBACK_WEEKS, Assumptions, Funnel, Thresholds
from funnelscope.explain import build_prompts, explain_cohorts
from funnelscope.explain.batch import load_explanations
from funnelscope.operators import normalize, segments, trends
from funnelscope.operators.common import channels_of, materialize, merchant_counts, with_cohorts
from funnelscope.operators.rollup import events_to_merchants, write_merchant_table
from funnelscope.plans import insights as plans
from funnelscope.sources import canonical_merchants, read_merchants_table, read_table_csv, write_table_csv
from funnelscope.sources.published import new_run, publish, published_dir


@dataclass(frozen=True)
class WeeklyRun:
    """Where a weekly run left its tables, and its cohort insights."""

    insights: DataFrame
    merchants_path: str
    insights_csv_path: str
    spikes_path: str
    explanations_dir: str
    report_path: str


def weekly_cohort_run(events: DataFrame, funnel: Funnel, as_of: date, complete: Callable[[str], str],
                      out_dir: str, thresholds: Thresholds = Thresholds(),
                      weeks: int = LOOKBACK_WEEKS) -> WeeklyRun:
    """Weekly batch from raw events.

    1. Roll the events up into the merchant table and write it (Parquet,
       replacing the previous one); later steps read the written table, so
       the rollup runs once and its lineage is cut.
    2. Compute the cohort insights and write them as a headed CSV folder.
    3. Write the weekly spikes.
    4. Ask the model about every cohort and save the parsed explanations.
    5. Write the report rows.
    """
    spark = events.sparkSession
    merchants_path = f"{out_dir}/merchants"
    write_merchant_table(canonical_merchants(events_to_merchants(events, funnel, as_of, weeks)), merchants_path)
    merchants = read_merchants_table(spark, merchants_path)
    # Merchants without a channel form no cohort; their weeks would only tear holes into the weekly grid.
    counts = materialize(merchant_counts(merchants.filter(F.col("channel").isNotNull())))

    # The insights are computed once, saved, and read back for the prompts,
    # the report and the result, so every output agrees with the saved file.
    insights_csv = f"{out_dir}/insights_csv"
    write_table_csv(plans.cohort_insights(merchants, counts, funnel, thresholds), insights_csv)
    insights = read_table_csv(spark, insights_csv, T.StructType.fromDDL(plans.INSIGHTS_SCHEMA))

    spikes_path = f"{out_dir}/spikes"
    trends.detect_spikes(trends.weekly_activation(counts), thresholds).write.mode("overwrite").parquet(spikes_path)

    explanations_dir = f"{out_dir}/explanations"
    explain_cohorts(build_prompts(insights, counts, funnel), complete, explanations_dir)

    report_path = f"{out_dir}/report"
    report = plans.report_rows(merchants, counts, funnel, load_explanations(spark, explanations_dir), thresholds,
                               insights=insights)
    report.write.mode("overwrite").parquet(report_path)
    return WeeklyRun(insights, merchants_path, insights_csv, spikes_path, explanations_dir, report_path)


def publish_weekly_run(events: DataFrame, funnel: Funnel, as_of: date, complete: Callable[[str], str], place: str,
                       thresholds: Thresholds = Thresholds(), weeks: int = LOOKBACK_WEEKS) -> DataFrame:
    """A weekly run whose results replace those of earlier runs at ``place``; returns its report as readers see it.

    The results become visible together once all are saved (see ``sources.published``).
    Each cohort's explanation in the report is the one that this run saved there.
    """
    run_dir = new_run(place)
    weekly_cohort_run(events, funnel, as_of, complete, run_dir, thresholds, weeks)
    publish(events.sparkSession, place, run_dir)
    return published_report(events.sparkSession, place)


def published_report(spark: SparkSession, place: str) -> DataFrame:
    """The report rows of the latest finished weekly run at ``place``."""
    return spark.read.parquet(f"{published_dir(spark, place)}/report")


@dataclass(frozen=True)
class DashboardRun:
    """Results of the dashboard over one set of uploads."""

    scorecard: DataFrame
    ingest: DataFrame
    summary: DataFrame
    alerts: DataFrame
    merchants: DataFrame


def dashboard_upload_run(lines: DataFrame, funnel: Funnel, thresholds: Thresholds = Thresholds(),
                         assumptions: Assumptions = Assumptions(), filters: dict | None = None) -> DashboardRun:
    """Dashboard flow over uploaded export lines.

    Lines are normalised (weeks bucketed on ingest, so not snapped again),
    optionally filtered by segment selections (keyword arguments of
    ``segments.filter_segments``), and turned into the scorecard, the
    executive summary and the alerts.  Every result fails on evaluation when
    an upload has no usable line.
    """
    # Normalise once into a written table: the report, the merchant rows and
    # both of their aggregates read it instead of re-parsing every line.
    normalized = materialize(normalize.normalized_lines(lines, funnel), "normalized_uploads")
    report = normalize.ingest_report_of(normalized)
    rows = normalized.filter("kept").select(*normalize.NORMALIZED_COLUMNS)
    counts = merchant_counts(rows)
    if filters:
        # Selected channels that the filters empty stay in the results with n = 0.
        selected = [c for c in filters.get("channels", segments.DEFAULT_CHANNELS)]
        present = channels_of(counts).filter(F.col("channel").isin(selected))
        rows = segments.filter_segments(rows, **filters)
        counts = with_cohorts(merchant_counts(rows), present)
    counts = materialize(counts)

    def guard(df: DataFrame) -> DataFrame:
        return normalize.require_usable(report, df)

    return DashboardRun(
        scorecard=guard(plans.cohort_scorecard(rows, counts, funnel, thresholds, assumptions, snap_weeks=False)),
        ingest=report,
        summary=guard(plans.executive_summary(rows, counts, funnel, thresholds, assumptions, snap_weeks=False)),
        alerts=guard(plans.alerts(counts, funnel, thresholds, assumptions, snap_weeks=False)),
        merchants=guard(rows),
    )


def save_dashboard_run(run: DashboardRun, out_dir: str) -> DataFrame:
    """Write a run's results as Parquet folders under ``out_dir``, replacing earlier ones; returns the saved scorecard.

    The folders are ``ingest``, ``scorecard``, ``summary`` and ``alerts``.  The
    report comes first, so an upload without a usable line fails before any
    result of it is saved.
    """
    results = {"ingest": normalize.checked_report(run.ingest), "scorecard": run.scorecard,
               "summary": run.summary, "alerts": run.alerts}
    for name, result in results.items():
        result.write.mode("overwrite").parquet(f"{out_dir}/{name}")
    return run.scorecard.sparkSession.read.schema(run.scorecard.schema).parquet(f"{out_dir}/scorecard")


def save_normalized_export(lines: DataFrame, funnel: Funnel, out_dir: str) -> DataFrame:
    """Write normalised uploads under ``out_dir``, replacing earlier ones; returns the saved merchant rows.

    ``merchants`` holds the rows of the usable lines and ``rejected`` the number
    of rejected lines per upload.
    """
    normalized = materialize(normalize.normalized_lines(lines, funnel), "normalized_uploads")
    rows = normalized.filter("kept").select(*normalize.NORMALIZED_COLUMNS)
    rejected = normalize.ingest_report_of(normalized).select("upload_name", F.col("skipped_rows").alias("rejected_rows"))
    rows.write.mode("overwrite").parquet(f"{out_dir}/merchants")
    rejected.write.mode("overwrite").parquet(f"{out_dir}/rejected")
    return lines.sparkSession.read.schema(rows.schema).parquet(f"{out_dir}/merchants")
