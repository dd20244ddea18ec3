"""Test persisted job outputs, failure recovery and idempotent reruns."""

import json
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import dayofmonth, lit

from stopclock import Feed
from stopclock.models.forest import ForestSettings
from stopclock.plans import exploration, features, ingest, operations, quality
from stopclock.plans.workflow import STAGES, Workflow, run_workflow, workflow_resume
from stopclock.sources.csv_tables import read_csv
from stopclock.storage import merged_table
from stopclock.storage.files import write_json
from stopclock.storage.merged_table import UpsertTable
from stopclock.storage.tables import materialize, new_scratch_path, scratch_scope
from tests import feeds
from tests.compare import assert_matches_records, assert_rows_equal, fetch_sql_records


class SimulatedFailure(Exception):
    """A made-up failure in the middle of a job."""


def test_intermediate_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with scratch_scope():
        df = materialize(spark.range(3), "numbers")
        path = Path(urlparse(df.inputFiles()[0]).path)
        assert df.count() == 3
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None)
            or spark.sparkContext.getCheckpointDir()
        )
        assert path.is_relative_to(urlparse(checkpoint_dir).path)
    assert not path.parent.exists()


def test_cluster_session_requires_checkpoint_dir():
    def make_cluster_session(conf):
        spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=spark_context)

    assert new_scratch_path(
        make_cluster_session({"spark.checkpoint.dir": "/shared/"}), "x"
    ).startswith("/shared/x-")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_cluster_session({}), "x")


@pytest.mark.parametrize("failing_step", ["staged.json", "applied/"])
def test_interrupted_upsert_recovers_without_data_loss_or_duplicates(
    spark, tmp_path, monkeypatch, failing_step
):
    table = UpsertTable(str(tmp_path), ["key"], "part")

    def upsert_batch(batch_id, *keys):
        updates_df = spark.createDataFrame(
            [(key, key // 10, 1) for key in keys], "key int, part int, seen bigint"
        )
        table.merge(
            batch_id,
            updates_df,
            lambda df: df.groupBy("key", "part").agg(F.sum("seen").alias("seen")),
        )

    def write_json_or_fail(session, path, value, original_write_json=write_json):
        if failing_step in path:
            raise SimulatedFailure
        original_write_json(session, path, value)

    upsert_batch("first", 1, 2, 11)
    unaffected_partition_files = sorted((tmp_path / "rows" / "part=1").iterdir())
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(merged_table, "write_json", write_json_or_fail)
        upsert_batch("second", 1, 21)
    for batch_id in ("second", "second", "first"):
        upsert_batch(batch_id, 1, 21)
    assert_rows_equal(
        table.read(spark).select("key", "seen"), [(1, 2), (2, 1), (11, 1), (21, 1)]
    )
    assert (
        sorted((tmp_path / "rows" / "part=1").iterdir()) == unaffected_partition_files
    )


def test_table_with_missing_metadata_is_not_overwritten(spark, tmp_path):
    (tmp_path / "applied").mkdir()
    with pytest.raises(FileNotFoundError, match="not starting over"):
        UpsertTable(str(tmp_path), ["id"], "part").merge(
            "next", spark.range(1).withColumn("part", lit(0))
        )


def test_incremental_delay_refresh_is_idempotent(spark, rough_feed, tmp_path):
    features.incremental_delay_refresh(spark, rough_feed, output_dir=str(tmp_path))
    rerun_df = features.incremental_delay_refresh(
        spark, rough_feed, output_dir=str(tmp_path)
    )
    expected = fetch_sql_records("incremental_delay_refresh", rough_feed)
    assert {row["change_type"] for row in expected} == {"new", "revised", "same"}
    assert_matches_records(rerun_df, expected)


def test_rerunning_service_date_overwrites_only_that_partition(spark, tmp_path):
    def run_punctuality_job(feed_name, local_time, **options):
        pings = [
            feeds.make_ping(
                day, "t", "s", local_time, f"2025-11-{day}", start_date=f"202511{day}"
            )
            for day in (12, 13)
        ]
        timetable = feeds.visits(("t", "s", 1, "8:00"))
        feed = feeds.write_feed(
            tmp_path / feed_name, vehicle_positions=pings, stop_times=timetable
        )
        return operations.daily_route_punctuality(
            spark, feed, output_dir=str(tmp_path), **options
        )

    run_punctuality_job("first", "08:00:00")
    punctuality_df = run_punctuality_job(
        "corrected", "08:05:00", service_date=date(2025, 11, 13)
    )
    actual_df = punctuality_df.select(
        dayofmonth("service_date"), "avg_delay_minutes", "previous_on_time_percentage"
    )
    assert_rows_equal(actual_df, [(12, 0.0, None), (13, 5.0, 0.0)])


def test_accepted_and_quarantined_pings_reconcile_with_input(
    spark, rough_feed, tmp_path
):
    quality.positions_quarantine(spark, rough_feed, str(tmp_path))
    accepted_df, quarantined_df = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("accepted", "quarantine")
    )
    saved_ids_df = accepted_df.select("id").union(quarantined_df.select("id"))
    assert_matches_records(
        saved_ids_df, feeds.read_rows(rough_feed, "vehicle_positions")
    )
    assert (
        dict(accepted_df.dtypes)["speed"],
        dict(quarantined_df.dtypes)["speed"],
    ) == ("double", "string")


def test_integrity_violations_preserve_raw_values(spark, tmp_path):
    out_of_order_stop_times = feeds.visits(
        ("t", "a", 1, "9:00"), ("t", "b", "2.0", "8:00")
    )
    feed = feeds.write_feed(tmp_path / "feed", stop_times=out_of_order_stop_times)
    quality.feed_integrity_check(spark, feed, str(tmp_path))
    (violation,) = (
        spark.read.parquet(f"{tmp_path}/violations")
        .filter("rule_name = 'stop_times_order'")
        .collect()
    )
    assert (
        json.loads(violation.row).items()
        >= {"line_no": 2, "stop_sequence": "2.0"}.items()
    )


def test_exploration_saves_features_and_previews(spark, worked_feed, tmp_path):
    exploration.exploration_report(spark, worked_feed, str(tmp_path))
    features_df = read_csv(
        spark,
        f"{tmp_path}/explored_features.csv",
        {"id": "bigint", "arrival_delay_minutes": "double"},
    )
    assert (
        features_df.count(),
        features_df.filter("id = 3").first().arrival_delay_minutes,
    ) == (8, -2)
    previews = json.loads((tmp_path / "previews.json").read_text())
    assert [
        len(previews[name]["rows"]) for name in ("pings", "timetable", "matched")
    ] == [5, 5, 5]
    assert "match_method" in previews["matched"]["columns"]


def test_workflow_resumes_and_overwrites_partial_output(spark, small_feed, tmp_path):
    workflow = Workflow(
        spark, Feed(small_feed), str(tmp_path), ForestSettings(trees=3, max_depth=3)
    )
    workflow.run(stop_after="features")
    completed_stage_files = sorted((tmp_path / "features").iterdir())
    # Simulate partial output from an attempt that failed while writing the next stage.
    (tmp_path / "training" / "training_data.csv").mkdir(parents=True)
    (tmp_path / "training" / "training_data.csv" / "part-0.csv").write_text(
        "id,line_no\n1,"
    )
    (tmp_path / "completed" / "training.json").write_text('{"stage": "trai')
    workflow.run()

    statement_names = (
        "positions_clean",
        "timetable_prepare",
        "schedule_match",
        "schedule_match",
        "training_table_build",
    )
    row_counts = [len(fetch_sql_records(name, small_feed)) for name in statement_names]
    row_counts += [1, len(fetch_sql_records("route_summary", small_feed))]
    expected = zip(STAGES, range(1, 8), row_counts, [1, 1, 1, 1, 2, 2, 2])
    assert_rows_equal(run_workflow(spark, small_feed, str(tmp_path)), expected)
    assert sorted((tmp_path / "features").iterdir()) == completed_stage_files
    assert not (tmp_path / "training" / "training_data.csv" / "part-0.csv").exists()


def test_workflow_raises_on_missing_feed_dir(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="Feed folder not found"):
        run_workflow(spark, tmp_path / "absent", str(tmp_path))


def test_resumed_workflow_runs_only_modeling_stages(spark, worked_feed):
    assert [
        row.attempt
        for row in workflow_resume(spark, worked_feed).orderBy("stage_no").collect()
    ] == [1] * 4 + [2] * 3


def test_ingesting_single_empty_file_returns_no_pings(spark, tmp_path):
    (tmp_path / "vehicle_positions_08:00.csv").touch()
    assert ingest.position_files_ingest(spark, tmp_path).isEmpty()
