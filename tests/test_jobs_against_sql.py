"""Check that every job with a SQL equivalent returns exactly the same rows as its reference query."""

import pytest

from stopclock.cli import batch_jobs
from stopclock.plans import features, predictions, sql
from tests.compare import assert_matches_sql, assert_rows_equal, run_sql

JOBS = {job.__name__: job for job in batch_jobs()} | {
    "stop_arrivals": predictions.study_stop_arrivals
}
JOBS_WITH_SQL = [
    name for name in sql.names() if name in JOBS and name != "feature_table_build"
]

# Jobs whose query plan depends on a value computed from the data, or that must return a row even for empty input.
EMPTY_INPUT_SENSITIVE_JOBS = (
    "daily_route_punctuality",
    "delay_histogram",
    "exploration_report",
    "feature_describe",
    "feed_integrity_check",
    "historical_baseline",
    "incremental_delay_refresh",
    "key_overlap",
    "seeded_sample",
)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, rough_feed, name):
    assert_matches_sql(
        JOBS[name](spark, rough_feed), sql.load_statement(name), rough_feed
    )


@pytest.mark.filterwarnings("ignore:The timetable knows")
@pytest.mark.parametrize("name", EMPTY_INPUT_SENSITIVE_JOBS)
def test_job_matches_reference_sql_on_empty_feed(spark, empty_feed, name):
    assert_matches_sql(
        JOBS[name](spark, empty_feed), sql.load_statement(name), empty_feed
    )


def test_feature_table_matches_reference_sql_and_passes_other_columns_through(
    spark, rough_feed
):
    features_df = features.feature_table_build(spark, rough_feed)
    columns, expected_rows = run_sql(
        sql.load_statement("feature_table_build"), rough_feed
    )
    assert_rows_equal(features_df.select(*columns), expected_rows)
    assert {
        "vehicle_label",
        "start_date",
        "stop_headsign",
        "pickup_type",
        "route_prefix",
    } <= set(features_df.columns)
