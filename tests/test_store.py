"""Tests for store snapshots: read isolation and the files affected by each write."""

import random
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from tallyhouse import Store
from tallyhouse.errors import NotLoadedError, StaleSnapshotError
from tallyhouse.sources import store as store_module
from tallyhouse.sources.folder import create_scratch_folder
from tallyhouse.sources.table import Table, optional, required
from tests.comparison import sort_rows, rows_of

FIELDS = (
    required("id", "bigint"),
    optional("label", "string"),
    required("year", "int"),
)
UNPARTITIONED_TABLE = Table("plain", ("id",), FIELDS)
PARTITIONED_TABLE = Table(
    "yearly", ("id",), FIELDS, partition_by="year", sort_by=("id",)
)


@pytest.fixture
def store(spark, tmp_path):
    return Store.at(spark, tmp_path / "a store")


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(
        list(rows), UNPARTITIONED_TABLE.ddl
    ).coalesce(1)


def test_writes_are_invisible_until_published_and_old_snapshots_stay_readable(
    store, frame
):
    snapshot = store.open()
    snapshot.replace(UNPARTITIONED_TABLE, frame((1, "a", 2013)))
    with pytest.raises(NotLoadedError):
        store.open().read(UNPARTITIONED_TABLE)
    v1_df = snapshot.publish(note="kept").read(UNPARTITIONED_TABLE)

    snapshot.replace(
        UNPARTITIONED_TABLE, v1_df.selectExpr("id + 1 AS id", "label", "year")
    )
    snapshot.replace(PARTITIONED_TABLE, v1_df)
    assert rows_of(store.open().read(UNPARTITIONED_TABLE)) == [(1, "a", 2013)]
    snapshot.publish()

    latest = store.open()
    assert (latest.number, latest.notes) == (2, {"note": "kept"})
    assert rows_of(latest.read(UNPARTITIONED_TABLE)) == [(2, "a", 2013)]
    assert (
        rows_of(latest.read(PARTITIONED_TABLE))
        == rows_of(store.open(1).read(UNPARTITIONED_TABLE))
        == rows_of(v1_df)
    )


def test_publish_from_stale_snapshot_is_rejected(store):
    first_writer = store.open()
    second_writer = store.open()
    first_writer.publish(by="first")
    with pytest.raises(StaleSnapshotError):
        second_writer.publish(by="second")
    assert store.open().notes == {"by": "first"}


@pytest.mark.parametrize(
    "table", [UNPARTITIONED_TABLE, PARTITIONED_TABLE], ids=lambda table: table.name
)
def test_empty_table_is_loaded_until_cleared(store, frame, table):
    snapshot = store.open()
    snapshot.replace(table, frame())
    assert snapshot.is_loaded(table)
    assert snapshot.read(table).isEmpty()
    snapshot.clear(table)
    assert not snapshot.is_loaded(table)
    assert snapshot.read(table).dtypes == frame().dtypes


def test_replace_partitions_does_not_rewrite_other_partitions(store, frame):
    snapshot = store.open()
    snapshot.replace(PARTITIONED_TABLE, frame())
    snapshot.replace_partitions(
        PARTITIONED_TABLE,
        frame((1, "a", 2011), (2, "b", 2012), (3, "c", 2013)),
        [2011, 2012, 2013],
    )
    files_before = set(snapshot.read(PARTITIONED_TABLE).inputFiles())
    snapshot.replace_partitions(
        PARTITIONED_TABLE, frame((2, "B", 2012), (4, "d", 2014)), [2012, 2013, 2014]
    )
    assert rows_of(snapshot.read(PARTITIONED_TABLE)) == [
        (1, "a", 2011),
        (2, "B", 2012),
        (4, "d", 2014),
    ]
    (unchanged_file,) = files_before & set(
        snapshot.read(PARTITIONED_TABLE).inputFiles()
    )
    assert "year=2011" in unchanged_file


def test_insert_missing_does_not_update_existing_rows(store, frame):
    snapshot = store.open()
    snapshot.insert_missing(
        UNPARTITIONED_TABLE, frame((1, "a", 1), (1, "a", 1), (5, "e", 1))
    )
    inserted_df = snapshot.insert_missing(
        UNPARTITIONED_TABLE, frame((5, "changed", 1), (3, "c", 1))
    )
    assert snapshot.insert_missing(UNPARTITIONED_TABLE, frame()).isEmpty()
    assert rows_of(inserted_df) == [(3, "c", 1)]
    assert rows_of(snapshot.read(UNPARTITIONED_TABLE)) == [
        (1, "a", 1),
        (3, "c", 1),
        (5, "e", 1),
    ]


def test_repeated_appends_are_compacted(store, frame, monkeypatch):
    monkeypatch.setattr(store_module, "MERGE_EVERY", 3)
    snapshot, file_counts = store.open(), []
    for key in range(10):
        assert rows_of(snapshot.append(UNPARTITIONED_TABLE, frame((key, "a", 1)))) == [
            (key, "a", 1)
        ]
        file_counts.append(len(snapshot.read(UNPARTITIONED_TABLE).inputFiles()))
    assert file_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2]
    assert rows_of(snapshot.read(UNPARTITIONED_TABLE)) == [
        (key, "a", 1) for key in range(10)
    ]


@pytest.mark.parametrize(
    "table", [UNPARTITIONED_TABLE, PARTITIONED_TABLE], ids=lambda table: table.name
)
def test_upsert_keeps_latest_row_per_key_across_compactions(
    store, frame, monkeypatch, table
):
    monkeypatch.setattr(store_module, "MERGE_EVERY", 2)
    rng = random.Random(1)
    snapshot = store.open()
    expected = {}
    rewritten = []
    for batch_size in (500, 5, 5, 0, 5, 5, 900, 5):
        ids = rng.sample(range(max(batch_size, 8)), batch_size)
        batch = {
            key: (key, rng.randbytes(20).hex(), rng.choice([2011, 2012])) for key in ids
        }
        files_before = set(snapshot.read_or_empty(table).inputFiles())
        assert rows_of(snapshot.upsert(table, frame(*batch.values()))) == sort_rows(
            batch.values()
        )
        expected |= batch
        snapshot = store.open(snapshot.publish().number)
        assert rows_of(snapshot.read(table)) == sort_rows(expected.values())
        rewritten.append(not files_before & set(snapshot.read(table).inputFiles()))
    assert rewritten == [True, False, False, False, False, False, True, False]


def test_unused_folders_excludes_folders_referenced_by_retained_snapshots(store, frame):
    snapshot, folders = store.open(), []
    for label in "abc":
        (file,) = snapshot.replace(
            UNPARTITIONED_TABLE, frame((1, label, 1))
        ).inputFiles()
        folders.append(Path(urlparse(file).path).parent.name)
        snapshot.publish()
    assert [
        Path(path).name for path in store.unused_folders(keep_editions=2)
    ] == folders[:1]


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first = create_scratch_folder(spark, "test")
    second = create_scratch_folder(spark, "test")
    base_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert first.path.startswith(base_dir)
    assert first.path != second.path


def test_tables_are_written_with_zstd_compression(store, frame):
    store.open().replace(UNPARTITIONED_TABLE, frame((1, "a", 2013)))
    (file,) = Path(store.folder.path).rglob("*.parquet")
    assert pq.read_metadata(file).row_group(0).column(0).compression == "ZSTD"
