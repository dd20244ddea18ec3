import os
from collections import Counter

from stopclock import Feed
from stopclock.plans import ingest
from tests import feeds, plain
from tests.compare import assert_matches_records, assert_rows_equal

JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    plain.JsonNumber: "number",
    bool: "boolean",
    type(None): "null",
}


def build_expected_summary(snapshot):
    document = plain.parse_json(snapshot["body"])
    timestamp = (
        plain.get_json_field(document, "header.timestamp", str, plain.JsonNumber) or ""
    )
    entities = plain.get_json_field(document, "entity", list)
    vehicles = [
        entity
        for entity in entities or []
        if plain.get_json_field(entity, "vehicle", dict) is not None
    ]
    return {
        **snapshot,
        "is_valid": document is not plain.INVALID_JSON,
        "feed_version": plain.get_json_field(
            document, "header.gtfs_realtime_version", str
        ),
        "feed_timestamp": (
            int(timestamp) if timestamp.isdigit() and len(timestamp) <= 18 else None
        ),
        "entity_count": None if entities is None else len(entities),
        "vehicle_count": None if entities is None else len(vehicles),
    }


def iter_json_path_types(value, path="$"):
    yield path, JSON_TYPES[type(value)]
    if isinstance(value, dict):
        for name, member in value.items():
            yield from iter_json_path_types(member, f"{path}.{name}")
    if isinstance(value, list):
        for element in value:
            yield from iter_json_path_types(element, f"{path}[]")


def test_documents_are_summarized_and_written_unchanged(spark, rough_feed, tmp_path):
    expected = [
        build_expected_summary(snapshot)
        for snapshot in feeds.read_rows(rough_feed, "realtime_snapshots")
    ]
    assert_matches_records(
        ingest.realtime_json_load(spark, rough_feed, str(tmp_path)), expected
    )
    for verdict in ("valid", "invalid"):
        saved_df = spark.read.parquet(f"{tmp_path}/documents/verdict={verdict}").select(
            "snapshot_id", "body"
        )
        assert_matches_records(
            saved_df,
            [row for row in expected if row["is_valid"] == (verdict == "valid")],
        )


def test_json_directory_loads_one_row_per_file(spark, tmp_path):
    bodies = [body for body in feeds.EDGE_CASE_JSON_BODIES if body is not None]
    for i, body in enumerate(bodies):
        (tmp_path / f"poll_11:{i}.json").write_bytes(body.encode())
    loaded_df = ingest.realtime_json_load(spark, tmp_path)
    assert_matches_records(
        loaded_df.drop("snapshot_id", "fetched_at"),
        [build_expected_summary({"body": body}) for body in bodies],
    )
    assert loaded_df.select("snapshot_id").distinct().count() == len(bodies)


def test_deeply_nested_and_oversized_members_are_parsed_and_validated(spark, tmp_path):
    def nest_in_arrays(value, depth=1500):
        return "[" * depth + value + "]" * depth

    # Synthetic data: oversized JSON members, and variants with one syntax error each.
    long_key = "n" * 60_000
    valid_members = [
        nest_in_arrays('{"a":"]\\""}'),
        "9" * 1200,
        "-0." + "1" * 1200,
        f'{{"{long_key}":1}}',
    ]
    malformed_members = [
        nest_in_arrays("1,"),
        nest_in_arrays("NaN"),
        nest_in_arrays("[}"),
        nest_in_arrays("")[:-1],
        "0" + "9" * 1200,
        f'{{"{long_key}\\x":1}}',
    ]
    common_fields = '"header":{"timestamp":7},"entity":[{"vehicle":{"stop_id":"8"}}]'
    for i, member in enumerate(valid_members + malformed_members):
        (tmp_path / f"poll-{i}.json").write_text(
            f'{{"extra":{member},{common_fields}}}'
        )
        os.utime(tmp_path / f"poll-{i}.json", (0, 1_762_000_000 + i))
    loaded_df = ingest.realtime_json_load(spark, tmp_path).orderBy("snapshot_id")
    expected = [(True, 7, 1)] * len(valid_members) + [(False, None, None)] * len(
        malformed_members
    )
    assert (
        loaded_df.select("is_valid", "feed_timestamp", "vehicle_count").collect()
        == expected
    )
    assert [
        row.stop_id for row in ingest.realtime_reports(spark, tmp_path).collect()
    ] == ["8"] * len(valid_members)


def test_shape_profile_covers_top_levels_of_deeply_nested_document(spark, tmp_path):
    (tmp_path / "poll.json").write_text("[" * 200_000 + "]" * 200_000)
    assert ("$[][]", "array", 1, 1) in ingest.realtime_shape_profile(
        spark, tmp_path
    ).collect()


def test_negative_zero_timestamp_parses_as_null(spark, tmp_path):
    for i, timestamp in enumerate(["-0", "0", '"0"', '"-0"']):
        header = f'"gtfs_realtime_version":"{i}","other":-0,"timestamp": {timestamp} '
        (tmp_path / f"poll-{i}.json").write_text(f'{{"header":{{{header}}}}}')
    loaded_df = ingest.realtime_json_load(spark, tmp_path).select(
        "feed_version", "feed_timestamp"
    )
    assert dict(loaded_df.collect()) == {"0": None, "1": 0, "2": 0, "3": None}


def test_snapshot_ids_increase_with_poll_time(spark, tmp_path):
    bodies = ["0", "1", "", "3", "4"]
    for i, body in enumerate(bodies):
        (tmp_path / f"poll-{i}.json").write_text(body)
        os.utime(tmp_path / f"poll-{i}.json", (0, 1_762_000_000 + i))
    assert [
        row.body
        for row in Feed.of(tmp_path).snapshots(spark).orderBy("snapshot_id").collect()
    ] == bodies


def test_vehicle_entities_are_extracted_as_pings(spark, rough_feed):
    expected = plain.extract_vehicle_reports(
        feeds.read_rows(rough_feed, "realtime_snapshots")
    )
    assert_matches_records(ingest.realtime_reports(spark, rough_feed), expected)


def test_shape_profile_counts_every_value(spark, rough_feed):
    value_counts = Counter()
    document_counts = Counter()
    for snapshot in feeds.read_rows(rough_feed, "realtime_snapshots"):
        if (document := plain.parse_json(snapshot["body"])) is not plain.INVALID_JSON:
            value_counts.update(iter_json_path_types(document))
            document_counts.update(set(iter_json_path_types(document)))
    expected = [
        (*path_type, value_counts[path_type], document_counts[path_type])
        for path_type in value_counts
    ]
    assert_rows_equal(ingest.realtime_shape_profile(spark, rough_feed), expected)
