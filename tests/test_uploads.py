"""Upload lines: alias resolution, week buckets, flags, progress and the ingest report."""

import pytest
from pyspark.sql import functions as F

from funnelscope.config import ONBOARDING_FUNNEL as FUNNEL
from funnelscope.operators import normalize
from funnelscope.plans.runs import dashboard_upload_run, save_dashboard_run, save_normalized_export
from funnelscope.sources import non_empty_lines, read_export_csv

COLUMNS = ["upload_row", "upload_name", "channel", "utm_source", "device", "cohort_week", "week",
           "steps_completed", "dropped_at_step", "activated", "days_to_activate"]


def lines(spark, rows):
    full = [tuple(r.get(c) for c in COLUMNS) for r in rows]
    schema = "upload_row bigint, " + ", ".join(f"{c} string" for c in COLUMNS[1:])
    return spark.createDataFrame(full, schema)


def by_row(df):
    return {r.upload_row: r for r in df.collect()}


def test_alias_resolution_skips_blank_cells(spark):
    df = lines(spark, [
        {"upload_row": 1, "upload_name": "a.csv", "channel": "", "utm_source": "Ads"},
        {"upload_row": 2, "upload_name": "a.csv", "channel": " \t", "utm_source": "  Ads  "},
        {"upload_row": 3, "upload_name": "a.csv", "channel": " Organic ", "utm_source": "Ads"},
    ])
    r = by_row(normalize.resolve_aliases(df))
    assert (r[1].channel, r[2].channel, r[3].channel) == ("Ads", "Ads", "Organic")


def test_headers_match_after_trim_and_lower_case(spark):
    df = spark.createDataFrame([(1, "x.csv", "Search Ads")], "upload_row bigint, upload_name string, ` Channel ` string")
    assert by_row(normalize.resolve_aliases(df))[1].channel == "Search Ads"


@pytest.mark.parametrize("raw,expected", [
    ("2026-05-10", "2026-05-04"), ("05/04/2026", "2026-05-04"), ("5/4/2026", "2026-05-04"),
    ("May 6 2026", "2026-05-04"), ("May 6, 2026", "2026-05-04"), ("2026-05-06T10:15:00", "2026-05-04"),
    ("W1", "W1"), ("  Week 12 ", "Week 12"), ("2026-5-6", "2026-5-6"), (None, None),
])
def test_week_bucket(spark, raw, expected):
    df = lines(spark, [{"upload_row": 1, "upload_name": "a.csv", "week": raw, "channel": "A"}])
    assert by_row(normalize.week_buckets(df))[1].week == expected


@pytest.mark.parametrize("raw,expected", [
    ("1", True), (" Yes ", True), ("y", True), ("TRUE", True), ("activated", True),
    ("0", False), ("No", False), ("n", False), ("false", False), ("pending", None), ("2", None), ("-", None),
])
def test_parse_flag(spark, raw, expected):
    df = lines(spark, [{"upload_row": 1, "upload_name": "a.csv", "activated": raw}])
    assert by_row(normalize.flags(df))[1].flag is expected


@pytest.mark.parametrize("fields,expected", [
    ({"dropped_at_step": "Connect Payment"}, (4, "connect_payment", False)),
    ({"activated": "yes"}, (6, None, True)),
    ({"activated": "no"}, (None, None, None)),
    ({"steps_completed": "9"}, (6, None, True)),
    ({"steps_completed": "3", "activated": "1"}, (3, "add_first_product", True)),
    ({"steps_completed": "2.7"}, (2, "add_store_details", False)),
    ({"steps_completed": "-1"}, (0, "signup", False)),
    ({"steps_completed": "4d", "dropped_at_step": "verify   email"}, (1, "verify_email", False)),
    ({"steps_completed": "NaN"}, (None, None, None)),
    ({"steps_completed": "six"}, (None, None, None)),
    ({"steps_completed": "1e1"}, (None, None, None)),
])
def test_infer_progress(spark, fields, expected):
    df = lines(spark, [{"upload_row": 1, "upload_name": "a.csv", "channel": "A", **fields}])
    r = by_row(normalize.infer_progress(df, FUNNEL))[1]
    assert (r.steps_completed, r.dropped_at_step, r.activated) == expected


@pytest.mark.parametrize("raw,expected", [("3", 3.0), ("-2", -2.0), ("1.5", 1.5), ("3 days", None),
                                          ("NaN", None), ("1e1", None)])
def test_days_must_be_plain_numbers(spark, raw, expected):
    df = lines(spark, [{"upload_row": 1, "upload_name": "a.csv", "channel": "A", "steps_completed": "6",
                        "days_to_activate": raw}])
    assert by_row(normalize.normalize_export(df, FUNNEL))[1].days_to_activate == expected


def test_ingest_report_counts_and_week_columns(spark):
    df = non_empty_lines(lines(spark, [
        {"upload_row": 1, "upload_name": "a.csv", "channel": "A", "steps_completed": "2", "cohort_week": "W1"},
        {"upload_row": 2, "upload_name": "a.csv", "channel": "A", "week": "W2"},           # no progress
        {"upload_row": 3, "upload_name": "a.csv"},                                           # empty line
        {"upload_row": 4, "upload_name": "a.csv", "channel": " "},                           # white space only
        {"upload_row": 5, "upload_name": "b.csv", "activated": "no", "channel": "B"},
    ]))
    rep = {r.upload_name: r for r in normalize.ingest_report(df, FUNNEL).collect()}
    a, b = rep["a.csv"], rep["b.csv"]
    assert (a.total_rows, a.used_rows, a.skipped_rows, a.usable) == (3, 1, 2, True)
    assert (a.week_column, a.other_week_columns) == ("week", ["cohort_week"])
    assert (b.total_rows, b.used_rows, b.usable, b.week_column, b.other_week_columns) == (1, 0, False, None, [])
    with pytest.raises(Exception, match="b.csv"):
        normalize.checked_report(normalize.ingest_report(df, FUNNEL)).collect()
    run = dashboard_upload_run(df, FUNNEL)
    with pytest.raises(Exception, match="b.csv"):
        run.scorecard.collect()
    ok = dashboard_upload_run(df.filter(F.col("upload_name") == "a.csv"), FUNNEL)
    assert [r.channel for r in ok.scorecard.collect()] == ["A"]


def test_saved_results_of_uploads(spark, tmp_path):
    rows = [{"upload_row": i, "upload_name": "a.csv", "channel": "A", "steps_completed": "2"} for i in range(3)]
    rows += [{"upload_row": 3, "upload_name": "a.csv", "channel": "A"},
             {"upload_row": 4, "upload_name": "b.csv", "channel": "B", "steps_completed": "6"}]
    df, out = lines(spark, rows), str(tmp_path)
    read = lambda name: spark.read.parquet(f"{out}/{name}").collect()

    assert {r.upload_row for r in save_normalized_export(df, FUNNEL, out).collect()} == {0, 1, 2, 4}
    assert {(r.upload_name, r.rejected_rows) for r in read("rejected")} == {("a.csv", 1), ("b.csv", 0)}

    run = dashboard_upload_run(df, FUNNEL)
    for _ in range(2):  # the second run replaces the first one's results
        assert {(r.channel, r.n) for r in save_dashboard_run(run, out).collect()} == {("A", 3), ("B", 1)}
    assert {(r.upload_name, r.used_rows) for r in read("ingest")} == {("a.csv", 3), ("b.csv", 1)}
    assert [r.weakest_channel for r in read("summary")] == ["A"]
    assert "A needs more data before its explanation can be trusted (n=3)" in {r.text for r in read("alerts")}


def test_read_export_csv(spark, tmp_path):
    # Made-up export lines for the test.
    path = tmp_path / "export_1.csv"
    path.write_text(
        'Channel,Steps_Completed,notes\n'
        'Organic,3,"multi\nline, with comma"\n'
        ',,\n'
        '"",2,\n'
        ' ,,\n',
        encoding="utf-8",
    )
    got = read_export_csv(spark, str(tmp_path)).orderBy("upload_row").collect()
    assert [(r.Channel, r.Steps_Completed, r.notes) for r in got] == [
        ("Organic", "3", "multi\nline, with comma"), (None, "2", None), (" ", None, None)]
    assert {r.upload_name for r in got} == {"export_1.csv"}


def test_channels_emptied_by_filters_stay_with_no_merchants(spark):
    rows = [{"upload_row": i, "upload_name": "a.csv", "channel": "A", "device": "Mobile", "steps_completed": "6",
             "cohort_week": "2026-09-07", "days_to_activate": "3"} for i in range(60)]
    rows += [{"upload_row": 100 + i, "upload_name": "a.csv", "channel": "B", "device": "Desktop",
              "steps_completed": "2", "cohort_week": "2026-09-07"} for i in range(10)]
    run = dashboard_upload_run(lines(spark, rows), FUNNEL,
                               filters={"channels": ["A", "B", "Z"], "devices": ["Mobile"]})
    card = {r.channel: r for r in run.scorecard.collect()}
    assert set(card) == {"A", "B"}
    b = card["B"]
    assert (b.n, b.activation_rate, b.worst_step, b.worst_drop, b.evidence_tier) == (
        0, 0.0, "verify_email", 0.0, "needs_validation")
    assert (b.signal_count, b.bullets, b.median_days) == (0, [], None)
    assert (b.impact, b.effort, b.priority, b.potential_lift, b.expected_merchants, b.expected_gmv) == (
        "Low", "Low", 2, 40.0, 0, 0)
    assert card["A"].n == 60 and card["A"].activation_rate == 100.0
    summary = run.summary.collect()[0]
    assert summary.weakest_channel == "B"
    texts = {a.text for a in run.alerts.collect()}
    assert "B needs more data before its explanation can be trusted (n=0)" in texts
    assert "B is 35.0 pts below the industry benchmark" in texts
