import pytest

from stopclock import Feed
from stopclock.operators.cleaning import prepare_timetable
from stopclock.plans import ingest
from stopclock.schemas import GTFS_SCHEMAS
from stopclock.sources.csv_tables import read_csv, write_csv
from tests import feeds
from tests.compare import assert_matches_records


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    texts = [
        "007",
        " padded ",
        'Bay "C", east',
        "back\\slash\\",
        '\\"',
        "#1",
        "a\nb",
        "a\r\nb",
        "c\rd",
        "é 🚏",
        None,
    ]
    texts += ['""', "\x00,"]
    coordinates = {"stop_lat": 0.1 + 0.2, "stop_lon": None}
    stops = [
        {"stop_id": text, "stop_name": text, "stop_desc": text, **coordinates}
        for text in texts
    ]
    stops.append(dict.fromkeys(GTFS_SCHEMAS["stops"]))
    write_csv(feeds.make_dataframe(spark, "stops", stops), f"{tmp_path}/stops.csv")
    assert_matches_records(
        read_csv(spark, f"{tmp_path}/stops.csv", GTFS_SCHEMAS["stops"], multiline=True),
        stops,
    )


def test_columns_are_resolved_by_header_and_rows_numbered_in_file_order(
    spark, tmp_path
):
    (tmp_path / "winter.txt").write_text(
        "\ufeffstop_id,shape_dist.km,trip_id,timepoint,arrival_time\r\n007,1.5,t,1.0,8:05:00\r\n008,2,t,x,25:10:00\r\n"
    )
    timetable_df = (
        Feed(str(tmp_path), timetable_file="winter.txt")
        .timetable(spark)
        .orderBy("line_no")
    )
    actual = timetable_df.select(
        "stop_id",
        "timepoint",
        "arrival_time_seconds",
        "departure_time",
        "`shape_dist.km`",
    ).collect()
    assert actual == [("007", 1, 29100, None, "1.5"), ("008", None, 90600, None, "2")]


def test_feed_load_skips_missing_files_and_overwrites_previous_output(spark, tmp_path):
    (tmp_path / "routes.txt").write_text("route_id\n")
    (tmp_path / "stop_times.txt").write_text(
        'trip_id,stop_id,arrival_time\nt,007,08:30\nt,7,8:30:00\n"",é🚏,--:--\n'
    )
    for _ in range(2):
        report = ingest.gtfs_feed_load(
            spark, tmp_path, f"{tmp_path}/out/processed"
        ).collect()
    column_stats = {(row.feed_table, row.column_name): row[2:] for row in report}
    assert {table for table, _ in column_stats} == {"routes", "stop_times"}
    assert (
        len(column_stats)
        == len(GTFS_SCHEMAS["routes"]) + len(GTFS_SCHEMAS["stop_times"]) + 2
    )
    assert column_stats["routes", "route_id"] == (0, 0, 0, 0)
    assert column_stats["stop_times", "trip_id"] == (3, 2, 1, 2)
    assert column_stats["stop_times", "stop_id"] == (3, 3, 3, 6)
    assert column_stats["stop_times", "arrival_time_seconds"] == (3, 2, 1, None)


def test_missing_timetable_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="stop_times"):
        Feed(str(tmp_path)).timetable(spark)


def test_prepare_timetable_rejects_malformed_time_in_strict_mode(spark):
    stop_times = feeds.visits(("t", "a", 1, None), ("t", "b", 2, "ab:cd"))
    prepare_timetable(
        feeds.make_dataframe(spark, "stop_times", stop_times[:1]), strict=True
    )
    with pytest.raises(ValueError, match="ab:cd"):
        prepare_timetable(
            feeds.make_dataframe(spark, "stop_times", stop_times), strict=True
        )
