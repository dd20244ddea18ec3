import pytest
from pyspark.sql.functions import col

from stopclock import Feed
from stopclock.operators.cleaning import clean_pings
from stopclock.operators.incremental import PingArchive
from stopclock.plans import ingest
from stopclock.sources.dumps import select_accepted_records
from tests import feeds, plain
from tests.compare import assert_matches_records, assert_rows_equal, fetch_sql_records
from tests.settings import spark_settings


def build_expected_pings(files):
    return [
        {**ping, "file_name": file["file_name"]}
        for file, ping in plain.dump_records(files)
        if ping
    ]


def build_expected_archive(feed):
    existing_rows = fetch_sql_records("positions_clean", feed)
    archive = {
        row["id"]: {**row, "change_type": "kept", "file_name": None}
        for row in existing_rows
    }
    existing_ids = set(archive)
    files = sorted(
        feeds.read_rows(feed, "position_files"),
        key=lambda file: (file["exported_at"], file["file_name"]),
    )
    for ping in build_expected_pings(files):
        if ping["id"] is not None:
            archive[ping["id"]] = {
                **ping,
                "change_type": "replaced" if ping["id"] in existing_ids else "inserted",
            }
    return archive.values()


@pytest.fixture
def landing(tmp_path, rough_feed):
    for file in feeds.read_rows(rough_feed, "position_files"):
        (tmp_path / file["file_name"]).write_bytes(file["content"].encode())
    return tmp_path


def test_parses_each_file_with_its_own_header(spark, rough_feed, tmp_path):
    pings = ingest.position_files_ingest(spark, rough_feed, str(tmp_path))
    assert_matches_records(
        pings, build_expected_pings(feeds.read_rows(rough_feed, "position_files"))
    )
    rejected = spark.read.parquet(f"{tmp_path}/rejected_records").drop("record_no")
    reference_records = plain.dump_records(
        feeds.read_rows(rough_feed, "position_files")
    )
    assert_matches_records(
        rejected.select("file_name"),
        [file for file, ping in reference_records if ping is None],
    )
    assert_rows_equal(
        rejected.filter(
            col("file_name").isin([name for name, _, _ in feeds.EDGE_CASE_DUMPS])
        ),
        [
            ("vehicle_positions_08:45.csv", "unclosed_quote", '3,1,"never closed,2,,1'),
            ("vehicle_positions_08:45.csv", "too_many_cells", "4,1,a,2,b,3,surplus"),
            ("vehicle_positions.csv", "too_many_cells", "6,"),
            ("vehicle_positions_all_rejected.csv", "unclosed_quote", '"1'),
        ],
    )
    saved_pings = spark.read.parquet(f"{tmp_path}/pings").filter(
        col("vehicle_label") == 'Spare "B", rear'
    )
    assert saved_pings.first().extra_columns == {"occupancy": "FULL"}


def test_csv_files_split_across_partitions_yield_same_pings(spark, rough_feed, landing):
    with spark_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        pings = ingest.position_files_ingest(spark, landing)
    assert_matches_records(
        pings, build_expected_pings(feeds.read_rows(rough_feed, "position_files"))
    )


def test_reads_only_specified_positions_file(spark, landing):
    pings = Feed(str(landing), positions_file="vehicle_positions_08:45.csv").pings(
        spark
    )
    assert_rows_equal(
        pings.select("speed"), [(5.0,), (7.0,), (None,), (2.0,), (6.0,), (None,)]
    )


def test_missing_dumps_raise_file_not_found(spark, tmp_path, empty_feed):
    (tmp_path / "notes.csv").write_text("id\n1\n")
    for feed in (
        tmp_path,
        empty_feed,
        Feed(str(tmp_path), positions_file="absent.csv"),
    ):
        with pytest.raises(FileNotFoundError, match="No position dump"):
            ingest.position_files_ingest(spark, feed)


def test_upsert_keeps_latest_record_and_is_idempotent(spark, rough_feed, tmp_path):
    for _ in range(2):
        assert_matches_records(
            ingest.positions_upsert(spark, rough_feed, str(tmp_path)),
            build_expected_archive(rough_feed),
        )
    null_id_pings = [
        ping
        for ping in build_expected_pings(feeds.read_rows(rough_feed, "position_files"))
        if ping["id"] is None
    ]
    assert (
        spark.read.parquet(f"{tmp_path}/records_without_id").count()
        == len(null_id_pings)
        > 0
    )


def test_upsert_is_independent_of_batch_order(spark, rough_feed, tmp_path):
    dump_pings = clean_pings(
        select_accepted_records(Feed(rough_feed).dump_records(spark))
    )
    is_oldest = col("file_name") == "vehicle_positions_z.csv"
    archive = PingArchive(str(tmp_path))
    archive.merge(dump_pings.filter(~is_oldest))
    archive.start_with(Feed(rough_feed).pings(spark))
    archive.merge(dump_pings.filter(is_oldest))
    assert_matches_records(archive.read(spark), build_expected_archive(rough_feed))
