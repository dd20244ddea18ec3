import csv
import shutil

import pytest

from stopclock.cli import main
from stopclock.streaming.ingest import read_reports
from tests import feeds


@pytest.fixture
def published_files(tmp_path):
    """Write the worked example as the CSV files an agency would publish, and return their directory."""
    tables = feeds.make_worked_example_tables()
    for table_name, file_name in (
        ("stop_times", "stop_times.txt"),
        ("vehicle_positions", "vehicle_positions_09:30.csv"),
    ):
        with open(tmp_path / file_name, "w", newline="") as file:
            columns = [
                column
                for column in feeds.TABLE_SCHEMAS[table_name]
                if column != "line_no"
            ]
            writer = csv.DictWriter(file, columns, extrasaction="ignore")
            writer.writeheader()
            writer.writerows(tables[table_name])
    return str(tmp_path)


def test_stop_arrivals_query_runs_on_published_files(spark, published_files, capsys):
    query_args = ["--route-id", "R", "--stop-id", "4", "--as-of", "2025-11-13 09:00"]
    assert main(["stop_arrivals", published_files, *query_args]) == 0
    output = capsys.readouterr().out
    assert "3.0 minutes" in output and "[2025-11-13 10:03:00]" in output


def test_save_option_writes_result_to_parquet(spark, worked_feed, tmp_path):
    assert (
        main(["top_routes", worked_feed, "--count", "1", "--save", f"{tmp_path}/top"])
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/top").collect() == [("R", 1, 8)]


def test_unknown_route_exits_with_error_message(spark, worked_feed, capsys):
    assert main(["route_summary", worked_feed, "--route-id", "nope"]) == 1
    assert "No pings with route_id 'nope'" in capsys.readouterr().err


def test_stream_processes_available_data_and_stops(
    spark, published_files, tmp_path_factory
):
    output_dir = tmp_path_factory.mktemp("ingested")
    assert main(["ingest_dumps", published_files, str(output_dir)]) == 0
    assert spark.read.parquet(f"{output_dir}/pings").count() == 8


def test_streams_read_json_files_and_timetable(spark, worked_feed, tmp_path):
    (tmp_path / "polls").mkdir()
    (tmp_path / "polls" / "08:00.json").write_text(
        feeds.EDGE_CASE_JSON_BODIES[-1], encoding="utf-8"
    )
    assert main(["collect_reports", f"{tmp_path}/polls", f"{tmp_path}/reports"]) == 0
    assert read_reports(spark, f"{tmp_path}/reports").select(
        "vehicle_id", "times_seen"
    ).collect() == [("v1", 1)]

    (tmp_path / "pings").mkdir()
    shutil.copy(f"{worked_feed}/vehicle_positions.parquet", tmp_path / "pings")
    assert (
        main(
            [
                "match_pings",
                f"{tmp_path}/pings",
                f"{tmp_path}/out",
                "--feed",
                worked_feed,
            ]
        )
        == 0
    )
    assert (
        spark.read.parquet(f"{tmp_path}/out/matched")
        .filter("match_method = 'nearest_time'")
        .first()
        .id
        == 4
    )
