"""Test the run monitoring reports that cannot be expressed in SQL. All error messages are synthetic."""

from collections import defaultdict
from datetime import timedelta
from itertools import pairwise
from statistics import fmean

from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from headrace.jobs import monitoring, shared_sql
from headrace.jobs.inputs import read_reports_and_specs
from headrace.jobs.monitoring_sql import FINAL_REPORTS
from headrace.monitoring import failure_risk, volumes
from headrace.monitoring.error_groups import group_errors
from tests import brute_force
from tests.comparison import assert_rows_equal, run_sql, collect_tuples

REPORT_COLUMNS = """
    report_id bigint, spec_id string, run_id string, status string, started_at string, completed_at string,
    rows_loaded bigint, error_message string"""
CUT_OFF = shared_sql.at("2024-01-22")


def test_row_counts_exclude_metadata_tables_and_non_numeric_values(frame):
    metrics = [
        (1, "_ingest_loads", "3"),
        (1, "a", "50"),
        (1, "a", "50"),
        (1, "xingestx_a", "1.9"),
        (2, "a", '"7"'),
    ]
    counts_df = volumes.rows_per_load(
        frame("load_id int, table_name string, items_count string", metrics)
    )
    assert_rows_equal(counts_df, [(1, 101), (2, 0)])


def test_failure_risk_outperforms_base_rate_on_holdout_runs(spark, data_dir):
    input_dir = str(data_dir / "sf0.01")
    query = f"SELECT avg(CAST(failed AS INT)) FROM {FINAL_REPORTS} WHERE started_at < {CUT_OFF}"
    ((base_rate,),) = collect_tuples(run_sql(query, input_dir))
    predictions = collect_tuples(
        monitoring.run_failure_model(spark, input_dir).select("failed", "failure_risk")
    )
    brier_score = fmean((failed - risk) ** 2 for failed, risk in predictions)
    assert len(predictions) >= 500 and brier_score <= 0.9 * fmean(
        (failed - base_rate) ** 2 for failed, _ in predictions
    )


def test_scores_all_holdout_runs_deterministically(spark, awkward_dir):
    scored_df, rescored_df = (
        monitoring.run_failure_model(spark, awkward_dir) for _ in range(2)
    )
    holdout_query = f"SELECT report_id, spec_id, failed FROM {FINAL_REPORTS} WHERE started_at >= {CUT_OFF}"
    assert_rows_equal(
        scored_df.filter("failure_risk BETWEEN 0 AND 1").drop("failure_risk"),
        collect_tuples(run_sql(holdout_query, awkward_dir)),
    )
    assert sorted(collect_tuples(scored_df)) == sorted(collect_tuples(rescored_df))


def test_features_do_not_leak_current_or_future_labels(spark, awkward_dir, any_size):
    reports_df, specs_df = read_reports_and_specs(spark, awkward_dir)
    cutoff = "2024-01-28T00:00:00Z"
    flipped_status = expr(
        "coalesce(map('success', 'failed', 'failed', 'success')[status], status)"
    )
    flipped_reports_df = reports_df.withColumn(
        "status",
        when(col("started_at") >= cutoff, flipped_status).otherwise(col("status")),
    )
    original_features_df, flipped_features_df = (
        failure_risk.build_run_features(df, specs_df)
        .filter(f"started_at <= TIMESTAMP '{cutoff}'")
        .drop("failed")
        for df in (reports_df, flipped_reports_df)
    )
    assert_rows_equal(flipped_features_df, collect_tuples(original_features_df))


def test_model_scores_with_empty_training_set(spark, awkward_dir):
    features_df = failure_risk.build_run_features(
        *read_reports_and_specs(spark, awkward_dir)
    )
    scored_df = failure_risk.score(
        features_df, failure_risk.fit(features_df.filter("false"))
    )
    assert_rows_equal(scored_df.select("failure_risk").distinct(), [(0.5,)])


def test_groups_error_messages_by_template(frame):
    message_builders = {
        "timed out after <*> s on <*>": lambda n: f"timed out after {n} s on db{n}.example.test",
        "status 429 for account <*>": lambda n: f"status 429 for account {'abcdef'[n % 6]}{'ghijk'[n // 6]}",
        "status 503 for account <*>": lambda n: f"status 503 for account {'lmnopq'[n % 6]}{'rstuv'[n // 6]}",
        "no table <*> in the source": lambda n: f"no table 'my t{n}' in the source"
        + "\n  at frame" * n,
    }
    messages = [
        build_message(index)
        for build_message in message_builders.values()
        for index in range(30)
    ]
    reports = [
        (report_id, "s", "", "failed", "2024-01-01T00:00:00Z", "", 0, message)
        for report_id, message in enumerate(messages)
    ]
    groups_df = group_errors(frame(REPORT_COLUMNS, reports * 2))
    assert_rows_equal(
        groups_df.select("template", "failures"),
        [(template, 30) for template in message_builders],
    )


def test_every_failure_is_in_exactly_one_group(spark, tables_dir):
    failure_count = run_sql(
        f"SELECT count(*) FROM {FINAL_REPORTS} WHERE failed", tables_dir
    )
    assert_rows_equal(
        monitoring.error_message_groups(spark, tables_dir).agg(F.sum("failures")),
        collect_tuples(failure_count),
    )


def test_schedule_delays_match_brute_force(spark, tables_dir):
    query = f"""
        SELECT spec_id, schedule, list({{'start': started_at, 'run_id': run_id}} ORDER BY started_at, report_id)
        FROM {FINAL_REPORTS} JOIN load_specs USING (spec_id) WHERE started_at IS NOT NULL GROUP BY ALL"""
    delays_by_spec = defaultdict(list)
    for spec_id, schedule, runs in collect_tuples(run_sql(query, tables_dir)):
        for previous_run, run in pairwise(runs):
            if not run["run_id"] and (
                scheduled_at := brute_force.next_tick(schedule, previous_run["start"])
            ):
                delays_by_spec[spec_id].append(
                    (run["start"] - scheduled_at) // timedelta(seconds=1)
                )
    expected = [
        (
            spec_id,
            len(delays),
            sum(delay < 0 for delay in delays),
            sum(delay > 300 for delay in delays),
            max(delays),
        )
        for spec_id, delays in delays_by_spec.items()
    ]
    assert expected
    assert_rows_equal(monitoring.schedule_delay_audit(spark, tables_dir), expected)
