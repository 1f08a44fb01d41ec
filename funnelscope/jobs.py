"""Ready-to-run jobs over a folder of tables, one per result.

Each job takes a ``SparkSession`` and the folder that holds the tables as
``<name>.parquet`` (``onboarding_merchants``, ``onboarding_events``,
``merchant_uploads``, ``explanation_calls``, ``funnel_steps``,
``cohort_annotations``) and returns a DataFrame; nothing is collected.

Stand-alone jobs group the merchant rows only by the columns their result
needs, so the Parquet scan reads just those columns.  Composite jobs build the
full count table once and share it.
"""

from __future__ import annotations

import os
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelscope.config import LOOKBACK_WEEKS, Funnel
from funnelscope.explain import latest_explanations
from funnelscope.explain import parse_explanations as parse_explanations_of
from funnelscope.explain import validate_explanations as validate_explanations_of
from funnelscope.explain.prompts import build_prompts as prompts_for
from funnelscope.functions import utc_date
from funnelscope.operators import (
    audit, drivers, evidence, kpis, launches, normalize, opportunity, root_causes, segments, trends, waiting,
)
from funnelscope.operators import funnel as fn
from funnelscope.operators.common import COUNT_DIMENSIONS, channels_of, materialize, merchant_counts, with_cohorts
from funnelscope.operators.rollup import events_to_merchants as rollup, write_merchant_table
from funnelscope.plans import filtered, history, insights
from funnelscope.plans.runs import dashboard_upload_run as dashboard_run
from funnelscope.plans.runs import save_dashboard_run, save_normalized_export
from funnelscope.session import new_run_dir
from funnelscope.sources import (
    MERCHANT_SCHEMA,
    load_merchants as pick_source,
    non_empty_lines,
    read_events,
    read_explanations,
    read_funnel,
    read_merchants_table,
    read_table_csv,
    write_explanations,
    write_table_csv,
)
from funnelscope.sources.merchants import SOURCE_ENV
from funnelscope.streaming import MerchantRefresh


def table_path(data_dir: str, name: str) -> str:
    """Location of a table in the tables folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """The canonical merchant table of ``onboarding_merchants``."""
    return read_merchants_table(spark, table_path(data_dir, "onboarding_merchants"))


def funnel_def(spark: SparkSession, data_dir: str) -> Funnel:
    """The funnel definition from the ``funnel_steps`` table."""
    return read_funnel(spark, table_path(data_dir, "funnel_steps"))


def counts(spark: SparkSession, data_dir: str, dims=COUNT_DIMENSIONS, reuse: bool = True) -> DataFrame:
    """The merchant count table grouped by ``dims``.

    With ``reuse`` (results that read it in several shapes) it is written once
    to the shared folder: otherwise Catalyst pushes different filters into each
    copy and each would rescan the merchant rows.  Results that read it once
    keep it lazy.
    """
    table = merchant_counts(merchants(spark, data_dir), dims)
    return materialize(table) if reuse else table


CH = ("channel",)
WEEKS = ("channel", "cohort_week")
SEGS = ("channel", "device", "business_type")
EVID = ("channel", "device", "business_type", "seller_type", "cohort_week")


# -- funnel -----------------------------------------------------------------

def funnel(spark, data_dir):
    """Merchants reaching each step per channel, and their percent rounded half to even."""
    return fn.funnel_pipeline(counts(spark, data_dir, CH, reuse=False), funnel_def(spark, data_dir))


def funnel_dashboard(spark, data_dir):
    """Merchants reaching each step per channel, with labels, percent rounded halves up."""
    return fn.funnel_dashboard(counts(spark, data_dir, CH, reuse=False), funnel_def(spark, data_dir))


def funnel_by_cohort_key(spark, data_dir):
    """Funnel per (channel, device) cohort; a missing device is its own cohort."""
    by = ("channel", "device")
    return fn.funnel_pipeline(counts(spark, data_dir, by, reuse=False), funnel_def(spark, data_dir), by)


def step_drop_rates(spark, data_dir):
    """Per channel and step: merchants at risk, those who stop there, and the drop rate."""
    return fn.step_drop_rates(counts(spark, data_dir, CH, reuse=False), funnel_def(spark, data_dir))


def peer_average_drop(spark, data_dir):
    """Per step: the unweighted mean drop rate over channels with merchants at risk."""
    return fn.peer_average_drop(counts(spark, data_dir, CH, reuse=False), funnel_def(spark, data_dir))


def biggest_drop(spark, data_dir):
    """Per channel: the largest fall between consecutive rounded funnel percents."""
    return fn.biggest_drop(counts(spark, data_dir, CH, reuse=False), funnel_def(spark, data_dir))


def worst_step(spark, data_dir):
    """Per channel: the step with the highest conditional drop rate."""
    return fn.worst_step(counts(spark, data_dir, CH, reuse=False), funnel_def(spark, data_dir))


def drop_severity(spark, data_dir):
    """Per channel: its worst-step drop over the cross-channel average at that step."""
    return fn.drop_severity(counts(spark, data_dir, CH), funnel_def(spark, data_dir))


def abandonment_share(spark, data_dir):
    """Over all channels: the step losing most merchants and its share of all losses."""
    return fn.abandonment_share(counts(spark, data_dir, (), reuse=False), funnel_def(spark, data_dir))


# -- trends -----------------------------------------------------------------

def weekly_activation(spark, data_dir):
    """Activation rate per cohort week (as given) and channel on a dense grid."""
    return trends.weekly_activation(counts(spark, data_dir, WEEKS))


def weekly_activation_dashboard(spark, data_dir):
    """Activation rate per Monday week and channel on a dense grid, rounded halves up."""
    return trends.weekly_activation_dashboard(counts(spark, data_dir, WEEKS))


def weekly_matrix(spark, data_dir):
    """The weekly activation grid pivoted to one row per week and a column per channel."""
    return trends.weekly_matrix(trends.weekly_activation(counts(spark, data_dir, WEEKS)))


def weekly_volatility(spark, data_dir):
    """Per channel: sample coefficient of variation of its weekly activation rates."""
    c = counts(spark, data_dir, WEEKS)
    return trends.weekly_volatility(trends.weekly_activation(c), channels_of(c))


def weekly_volatility_dashboard(spark, data_dir):
    """Per channel: population coefficient of variation of its rounded Monday-week rates."""
    c = counts(spark, data_dir, WEEKS)
    return trends.weekly_volatility_dashboard(trends.weekly_activation_dashboard(c), channels_of(c))


def detect_spikes(spark, data_dir):
    """Week-over-week moves above the spike threshold on the unrounded weekly grid."""
    return trends.detect_spikes(trends.weekly_activation(counts(spark, data_dir, WEEKS)))


def detect_spikes_dashboard(spark, data_dir):
    """Week-over-week moves above the spike threshold on the rounded Monday-week grid."""
    return trends.detect_spikes_dashboard(trends.weekly_activation_dashboard(counts(spark, data_dir, WEEKS)))


def week_over_week_delta(spark, data_dir):
    """Change of the mean channel rate between the two latest Monday weeks."""
    return trends.week_over_week_delta(trends.weekly_activation_dashboard(counts(spark, data_dir, WEEKS)))


def spike_drivers(spark, data_dir):
    """What each device, business type and seller type contributed to every dashboard spike."""
    return drivers.spike_drivers(counts(spark, data_dir))


def annotate_spikes(spark, data_dir):
    """Dashboard spikes with every note pinned to the same week."""
    spikes = trends.detect_spikes_dashboard(trends.weekly_activation_dashboard(counts(spark, data_dir, WEEKS)))
    notes = spark.read.parquet(table_path(data_dir, "cohort_annotations"))
    return trends.annotate_spikes(spikes, notes)


# -- evidence ---------------------------------------------------------------

def evidence_tier(spark, data_dir):
    """Per channel: how far an explanation can be trusted (sample size, weekly stability)."""
    return evidence.evidence_tier(counts(spark, data_dir, WEEKS))


def evidence_tier_dashboard(spark, data_dir):
    """Per channel: the evidence tier by the dashboard's volatility rule."""
    return evidence.evidence_tier_dashboard(counts(spark, data_dir, WEEKS))


def dominant_segment(spark, data_dir):
    """Per channel: the most common device and business type and their shares."""
    return evidence.dominant_segment(counts(spark, data_dir, SEGS))


def first_time_share(spark, data_dir):
    """Per channel: the percent of merchants who are first-time sellers."""
    return evidence.first_time_share(counts(spark, data_dir, ("channel", "seller_type"), reuse=False))


def evidence_signals(spark, data_dir):
    """Per channel: five evidence checks with threshold, actual value and pass flag."""
    return evidence.evidence_signals(counts(spark, data_dir, EVID), funnel_def(spark, data_dir))


def evidence_bullets(spark, data_dir):
    """Per channel: one plain sentence per passed evidence check."""
    return evidence.evidence_bullets(counts(spark, data_dir, EVID), funnel_def(spark, data_dir))


# -- priority and opportunity -------------------------------------------------

def priority_score(spark, data_dir):
    """Per channel: impact and effort of fixing its worst step, and a star priority."""
    return opportunity.priority_score(counts(spark, data_dir, CH, reuse=False), funnel_def(spark, data_dir))


def channel_opportunity(spark, data_dir):
    """Per channel: lift to the target rate and the merchants and sales it would add."""
    return opportunity.channel_opportunity(counts(spark, data_dir, CH, reuse=False))


def total_opportunity(spark, data_dir):
    """Merchants and sales gained if the overall rate reached the target."""
    return opportunity.total_opportunity(counts(spark, data_dir, (), reuse=False))


def benchmark_comparison(spark, data_dir):
    """Each channel's rate beside the company average, target and industry rate."""
    return opportunity.benchmark_comparison(counts(spark, data_dir, CH))


def priority_ranking(spark, data_dir):
    """Channels ranked by priority stars with step, impact, effort and merchants."""
    return opportunity.priority_ranking(counts(spark, data_dir, CH), funnel_def(spark, data_dir))


def weakest_benchmark_gap(spark, data_dir):
    """The weakest channel's gaps to the company average and industry, with its evidence."""
    c = counts(spark, data_dir, EVID)
    f = funnel_def(spark, data_dir)
    return opportunity.weakest_benchmark_gap(c, f, evidence.evidence_bullets(c, f))


def channel_contrast(spark, data_dir):
    """The channel with the worst step drop against the one losing fewest at that step."""
    return opportunity.channel_contrast(counts(spark, data_dir, CH), funnel_def(spark, data_dir))


# -- segments -----------------------------------------------------------------

def segment_drop_off(spark, data_dir):
    """Per channel and step: drop rates per device and business type against the baseline."""
    return segments.segment_drop_off(counts(spark, data_dir, SEGS, reuse=False), funnel_def(spark, data_dir))


def segment_drop_off_by_seller_type(spark, data_dir):
    """The drill-down with seller type beside device and business type."""
    dimensions = (*segments.DRILL_DIMENSIONS, "seller_type")
    by_seller = counts(spark, data_dir, (*CH, *dimensions), reuse=False)
    return segments.segment_drop_off(by_seller, funnel_def(spark, data_dir), dimensions)


def segment_anomaly(spark, data_dir):
    """Each device and business-type segment classified against its baseline drop rate."""
    return segments.segment_anomaly(counts(spark, data_dir, SEGS, reuse=False), funnel_def(spark, data_dir))


def top_abnormal_segment(spark, data_dir):
    """Per channel and step: the abnormal segment with the highest drop rate."""
    return segments.top_abnormal_segment(counts(spark, data_dir, SEGS, reuse=False), funnel_def(spark, data_dir))


def activation_by_segment(spark, data_dir):
    """Activation percent by business type, device and channel."""
    return segments.activation_by_segment(counts(spark, data_dir, SEGS, reuse=False))


def dimension_values(spark, data_dir):
    """Distinct values of the filter dimensions and whether any merchant has a week."""
    return segments.dimension_values(counts(spark, data_dir))


def filter_segments(spark, data_dir):
    """Merchants of the default segment selection (missing segments are kept)."""
    return segments.filter_segments(spark.read.parquet(table_path(data_dir, "onboarding_merchants")))


# -- headline figures -----------------------------------------------------------

def worst_channel(spark, data_dir):
    """The channel with the lowest rounded pipeline activation rate."""
    return kpis.worst_channel(counts(spark, data_dir, CH, reuse=False), funnel_def(spark, data_dir))


def worst_channel_dashboard(spark, data_dir):
    """The channel with the lowest unrounded activation rate by the flag."""
    return kpis.worst_channel_dashboard(counts(spark, data_dir, CH, reuse=False))


def median_days(spark, data_dir):
    """Median days to launch overall and per channel (middle values averaged)."""
    return kpis.median_days(merchants(spark, data_dir))


def median_days_dashboard(spark, data_dir):
    """Median days to launch overall and per channel (upper middle value)."""
    return kpis.median_days_dashboard(merchants(spark, data_dir))


def investigation_count(spark, data_dir):
    """Channels whose evidence tier is not observed, as the overview counts them."""
    return kpis.investigation_count(counts(spark, data_dir, WEEKS))


def investigation_count_dashboard(spark, data_dir):
    """Channels not observed by the dashboard rule plus detected spikes."""
    return kpis.investigation_count_dashboard(counts(spark, data_dir, WEEKS))


def overall_kpis(spark, data_dir):
    """Overview headline figures: totals, rate, worst channel, median days, cohorts to check."""
    m = merchants(spark, data_dir)
    return kpis.overall_kpis(m, materialize(merchant_counts(m, WEEKS)), funnel_def(spark, data_dir))


def overall_kpis_dashboard(spark, data_dir):
    """Dashboard headline figures; no row for an empty table."""
    m = merchants(spark, data_dir)
    return kpis.overall_kpis_dashboard(m, merchant_counts(m, CH))


# -- composite results -------------------------------------------------------------

def cohort_insights(spark, data_dir):
    """Per channel: size, activation, biggest drop, evidence tier and median days."""
    m = merchants(spark, data_dir)
    return insights.cohort_insights(m, materialize(merchant_counts(m, WEEKS)), funnel_def(spark, data_dir))


def cohort_scorecard(spark, data_dir):
    """Per channel: the dashboard scorecard (worst step, evidence, priority, opportunity)."""
    m = merchants(spark, data_dir)
    return insights.cohort_scorecard(m, materialize(merchant_counts(m)), funnel_def(spark, data_dir))


def filtered_scorecard(spark, data_dir):
    """The dashboard scorecard after the default segment filters.

    Rows are kept as ``filter_segments`` keeps them (selected channels, Mobile or
    missing device); a selected channel that the filters empty stays with n = 0.
    """
    m = merchants(spark, data_dir)
    present = channels_of(merchant_counts(m, CH)).filter(F.col("channel").isin(list(segments.DEFAULT_CHANNELS)))
    kept = segments.filter_segments(m)
    counts = materialize(with_cohorts(merchant_counts(kept), present))
    return insights.cohort_scorecard(kept, counts, funnel_def(spark, data_dir))


def filtered_dashboard(spark, data_dir):
    """Headline figures, summary and alerts of the dashboard after the default segment filters."""
    return filtered.filtered_dashboard(merchants(spark, data_dir), funnel_def(spark, data_dir))


def root_cause_segments(spark, data_dir):
    """The broadest segments that lose far more merchants at a step than their channel does."""
    return root_causes.root_cause_segments(counts(spark, data_dir), funnel_def(spark, data_dir))


def executive_summary(spark, data_dir):
    """One-row summary: weekly change, weakest channel, abandonment, opportunity, contrast."""
    m = merchants(spark, data_dir)
    return insights.executive_summary(m, materialize(merchant_counts(m)), funnel_def(spark, data_dir))


def alerts(spark, data_dir):
    """Alerts: spikes, cohorts needing more data and cohorts well below the industry rate."""
    return insights.alerts(counts(spark, data_dir, WEEKS), funnel_def(spark, data_dir))


# -- uploads ---------------------------------------------------------------------

def upload_lines(spark, data_dir):
    """Non-empty lines of ``merchant_uploads`` (an export table, every cell text)."""
    return non_empty_lines(spark.read.parquet(table_path(data_dir, "merchant_uploads")))


def read_export_csv(spark, data_dir):
    """Non-empty lines of the uploaded exports, unchanged."""
    return upload_lines(spark, data_dir)


def resolve_aliases(spark, data_dir):
    """The nine merchant fields resolved per upload line from their header aliases."""
    return normalize.resolve_aliases(upload_lines(spark, data_dir))


def week_bucket(spark, data_dir):
    """Each upload line's week snapped to its Monday, or kept as a label."""
    return normalize.week_buckets(upload_lines(spark, data_dir))


def parse_flag(spark, data_dir):
    """Each upload line's activation flag read as true, false or NULL."""
    return normalize.flags(upload_lines(spark, data_dir))


def infer_progress(spark, data_dir):
    """Steps completed, failed step and activation derived per upload line."""
    return normalize.infer_progress(upload_lines(spark, data_dir), funnel_def(spark, data_dir))


def normalize_export(spark, data_dir):
    """Canonical merchant rows of the usable upload lines, saved beside each upload's count of rejected lines."""
    out_dir = new_run_dir(spark, "normalize_export")
    return save_normalized_export(upload_lines(spark, data_dir), funnel_def(spark, data_dir), out_dir)


def ingest_report(spark, data_dir):
    """Per upload: lines used and skipped and the week columns matched; an unusable upload is an error."""
    return normalize.checked_report(normalize.ingest_report(upload_lines(spark, data_dir), funnel_def(spark, data_dir)))


def dashboard_upload_run(spark, data_dir):
    """The dashboard scorecard over the normalised uploads, saved beside the ingest report, summary and alerts."""
    run = dashboard_run(upload_lines(spark, data_dir), funnel_def(spark, data_dir))
    return save_dashboard_run(run, new_run_dir(spark, "dashboard_upload_run"))


def upload_executive_summary(spark, data_dir):
    """The executive summary the dashboard shows beside an upload's scorecard."""
    return dashboard_run(upload_lines(spark, data_dir), funnel_def(spark, data_dir)).summary


def upload_alerts(spark, data_dir):
    """The alert list of an upload: spikes, cohorts needing data, cohorts below industry."""
    return dashboard_run(upload_lines(spark, data_dir), funnel_def(spark, data_dir)).alerts


# -- event rollup, sources and stores ------------------------------------------------

def events(spark, data_dir):
    """The onboarding event log with its fixed schema."""
    return read_events(spark, table_path(data_dir, "onboarding_events"))


def full_history_as_of(spark, data_dir, weeks: int = LOOKBACK_WEEKS) -> date:
    """The ``as_of`` whose lookback opens at the UTC day of the log's first event.

    Used when a job is given no ``as_of``: the whole history is rolled up
    (one scalar is read from the log to build a literal, pushable predicate).
    """
    first = events(spark, data_dir).agg(F.min(utc_date(F.col("event_ts")))).first()[0]
    if first is None:
        return date.today()
    return first + timedelta(days=7 * weeks)


def events_to_merchants(spark, data_dir, as_of: date | None = None):
    """Roll the event log up, write the merchant table (replacing it) and read it back."""
    f = funnel_def(spark, data_dir)
    as_of = as_of or full_history_as_of(spark, data_dir)
    path = new_run_dir(spark, "events_to_merchants") + "/merchants"
    write_merchant_table(rollup(events(spark, data_dir), f, as_of), path)
    return spark.read.parquet(path)


def event_log_audit(spark, data_dir):
    """Faults of the event log per event name; the misspelt rows are set aside in a table beside the saved result."""
    e, f, path = events(spark, data_dir), funnel_def(spark, data_dir), new_run_dir(spark, "event_log_audit")
    audit.misspelt_events(e, f).write.parquet(f"{path}/quarantine")
    audit.event_log_audit(e, f).write.parquet(f"{path}/audit")
    return spark.read.parquet(f"{path}/audit")


def step_waiting_times(spark, data_dir):
    """Per channel and step: how long merchants take from the step before."""
    return waiting.step_waiting_times(events(spark, data_dir), funnel_def(spark, data_dir))


def launch_curves(spark, data_dir, as_of: date = date(2026, 12, 28)):
    """Per channel and signup week, the share of merchants launched within 1 to 56 days."""
    return launches.launch_curves(events(spark, data_dir), funnel_def(spark, data_dir), as_of)


def weekly_report_history(spark, data_dir):
    """What each past Monday's run would have reported per channel, from the events it could see."""
    return history.weekly_report_history(events(spark, data_dir), funnel_def(spark, data_dir))


def merchant_refresh_stream(spark, data_dir, as_of: date | None = None, buckets: int = 16):
    """Consume the event log as a stream into a fresh refresh folder; the merchant table after it."""
    as_of = as_of or full_history_as_of(spark, data_dir)
    refresh = MerchantRefresh(
        spark, data_dir.rstrip("/"), new_run_dir(spark, "merchant_refresh"), funnel_def(spark, data_dir),
        buckets=buckets, file_glob="onboarding_events.parquet",
    )
    refresh.run(as_of)
    return refresh.merchant_table()


def read_merchants_csv(spark, data_dir):
    """The merchant table in canonical columns and types."""
    return merchants(spark, data_dir)


def load_merchants(spark, data_dir, source: str | None = None, as_of: date | None = None):
    """The merchant table from the chosen source (argument, environment setting, else CSV).

    Only the warehouse source reads the event log, also for a default ``as_of``.
    """
    source = source or os.environ.get(SOURCE_ENV) or "csv"
    if as_of is None and source.strip().lower() != "csv":
        as_of = full_history_as_of(spark, data_dir)
    return pick_source(
        spark, source,
        merchants_path=table_path(data_dir, "onboarding_merchants"),
        events_path=table_path(data_dir, "onboarding_events"),
        funnel=funnel_def(spark, data_dir),
        as_of=as_of,
    )


def insights_csv_export(spark, data_dir):
    """Write the canonical merchant table as headed CSV (overwrite) and read it back."""
    path = new_run_dir(spark, "insights_csv_export") + "/merchants_csv"
    write_table_csv(merchants(spark, data_dir), path)
    return read_table_csv(spark, path, MERCHANT_SCHEMA)


def explanation_calls(spark, data_dir):
    """The table of explanation requests and raw replies."""
    return spark.read.parquet(table_path(data_dir, "explanation_calls"))


def explanations_store(spark, data_dir):
    """Save the latest parsed explanation per channel as JSON lines and load the store."""
    path = new_run_dir(spark, "explanations_store") + "/explanations"
    write_explanations(latest_explanations(explanation_calls(spark, data_dir)), path)
    return read_explanations(spark, path)


def parse_explanations(spark, data_dir):
    """WHY, FIX and METRIC parts of every reply."""
    return parse_explanations_of(explanation_calls(spark, data_dir))


def validate_explanations(spark, data_dir):
    """Missing request fields and a status per explanation call."""
    return validate_explanations_of(explanation_calls(spark, data_dir))


def build_prompts(spark, data_dir):
    """One explanation prompt per cohort, worded by its evidence tier."""
    m = merchants(spark, data_dir)
    c = materialize(merchant_counts(m, WEEKS))
    f = funnel_def(spark, data_dir)
    return prompts_for(insights.cohort_insights(m, c, f), c, f)


def report_rows(spark, data_dir):
    """Report rows: cohort insights with saved explanations, and one line per spike."""
    m = merchants(spark, data_dir)
    f = funnel_def(spark, data_dir)
    return insights.report_rows(m, materialize(merchant_counts(m, WEEKS)), f, explanations_store(spark, data_dir))
