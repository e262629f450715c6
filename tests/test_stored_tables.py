from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException

from tests.builders import rows, table, values
from tripmart.sources.scratch import new_scratch_path
from tripmart.sources.stored import PartitionedTable

SCHEMA = {"id": "bigint", "at": "timestamp_ntz", "note": "string"}
JANUARY, FEBRUARY, MARCH = (datetime(2025, month, 15) for month in (1, 2, 3))


@pytest.fixture
def notes(spark):
    return lambda *records: table(spark, records, SCHEMA)


@pytest.fixture
def stored(spark, tmp_path, notes):
    notes_table = PartitionedTable(spark, str(tmp_path / "notes"), SCHEMA, "at")
    timestamps_by_id = {1: JANUARY, 2: FEBRUARY, 3: FEBRUARY, None: None}
    notes_table.replace(
        notes(*((key, timestamp, "old") for key, timestamp in timestamps_by_id.items()))
    )
    return notes_table


def test_missing_table_reads_as_empty(spark, tmp_path):
    missing_table = PartitionedTable(spark, str(tmp_path / "absent"), SCHEMA, "at")
    assert missing_table.read().dtypes == list(SCHEMA.items())
    assert missing_table.read_latest(35).isEmpty()
    assert missing_table.high_water_mark() is None


def test_upsert_replaces_by_key_and_leaves_other_partitions_untouched(stored, notes):
    january_files = stored.read_periods([202501]).inputFiles()
    stored.upsert(
        notes((2, FEBRUARY, "new"), (4, MARCH, "new"), (None, None, "new")), ["id"]
    )
    assert values(stored.read().filter("note = 'new'"), "id") == [None, 2, 4]
    assert values(stored.read().filter("note = 'old'"), "id") == [1, 3]
    assert stored.read_periods([202501]).inputFiles() == january_files
    assert stored.high_water_mark() == MARCH


def test_upsert_since_date_preserves_older_and_unmatched_rows(stored, notes):
    stored.append(notes((5, datetime(2025, 2, 1), "old")))
    stored.upsert(notes((2, FEBRUARY, "new")), ["id"], since=FEBRUARY.date())
    assert rows(stored.read_periods([202502]), "id", "note") == [
        (2, "new"),
        (3, "old"),
        (5, "old"),
    ]


def test_upsert_since_date_replaces_row_whose_timestamp_moved_past_watermark(
    stored, notes
):
    stored.upsert(
        notes((2, datetime(2025, 2, 27), "new")), ["id"], since=FEBRUARY.date()
    )
    assert rows(stored.read_periods([202502]), "id", "note") == [(2, "new"), (3, "old")]


def test_replace_overwrites_table_and_existing_readers_keep_their_snapshot(
    stored, notes
):
    snapshot_df = stored.read()
    stored.replace(notes((9, MARCH, "new")))
    assert values(stored.read(), "id") == [9]
    assert values(snapshot_df, "id") == [None, 1, 2, 3]
    assert sorted(Path(folder).name for folder in stored.unused_folders()) == [
        "month=0",
        "month=202501",
        "month=202502",
    ]


def test_replace_periods_can_empty_target_partitions_and_rejects_rows_outside_them(
    stored, notes
):
    stored.replace_periods(notes((7, MARCH, "new")), [202502, 202503])
    with pytest.raises(ValueError, match="202501"):
        stored.replace_periods(notes((8, JANUARY, "stray")), [202503])
    assert values(stored.read(), "id") == [None, 1, 7]


def test_append_is_idempotent_per_load_id(stored, notes):
    assert stored.append(notes((4, MARCH, "new")), load_id="march") == {202503}
    assert stored.append(notes((4, MARCH, "new")), load_id="march") == set()
    stored.append(notes((1, JANUARY, "again")))
    assert values(stored.read(), "id") == [None, 1, 1, 2, 3, 4]


def test_failed_write_leaves_table_unchanged(stored, notes):
    batch_df = notes((2, FEBRUARY, "new")).repartition(1)
    failing_df = batch_df.selectExpr("id", "at", "string(raise_error('lost')) AS note")
    with pytest.raises(SparkRuntimeException, match="lost"):
        stored.upsert(failing_df, ["id"])
    assert set(values(stored.read(), "note")) == {"old"}


def test_append_rejects_mismatched_column_types(stored, notes):
    with pytest.raises(TypeError, match="bigint"):
        stored.append(
            notes((4, MARCH, "new")).selectExpr("string(id) AS id", "at", "note")
        )


def test_commit_from_stale_version_fails(stored, notes):
    stale_version = stored.version()
    stored.append(notes((4, MARCH, "new")))
    with pytest.raises(FileExistsError):
        stored.commit(stale_version.followed_by({}))


def test_read_from_date_prunes_earlier_partitions(stored):
    input_files = stored.read_from(date(2025, 2, 28)).inputFiles()
    assert {Path(file).parent.name for file in input_files} == {"month=202502"}
    assert values(stored.read_latest(0), "id") == [2, 3]
    assert values(stored.read_latest(1), "id") == [1, 2, 3]


def fake_cluster_session(conf):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_path_on_cluster_requires_shared_checkpoint_dir():
    session = fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert new_scratch_path(session, "edges").startswith(
        "hdfs:///shared/tripmart/edges-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(fake_cluster_session({}), "edges")
