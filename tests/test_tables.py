import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pytest

from tests.made_up import at, make_df, values
from tickmart.sources import files, scratch
from tickmart.sources.files import LockTimeout, lock
from tickmart.sources.tables import AppendTable, VersionedTable

TABLE_SCHEMA = "id STRING, day DATE, value INT"
FIRST, SECOND = date(2025, 1, 1), date(2025, 1, 2)


def list_data_files(directory) -> set[Path]:
    return {path for path in Path(directory).rglob("part-*")}


@pytest.fixture(params=[AppendTable, VersionedTable])
def table(request, spark, tmp_path):
    return request.param(
        spark, str(tmp_path / "table"), TABLE_SCHEMA, ["id", "day"], ["day"]
    )


def test_missing_table_reads_as_empty_with_schema(table):
    assert not table.exists()
    assert table.read().dtypes == [("id", "string"), ("day", "date"), ("value", "int")]
    assert table.read().count() == 0


def test_upsert_updates_matching_keys_without_deleting_files(spark, table, tmp_path):
    table.upsert(
        make_df(
            spark, TABLE_SCHEMA, [("a", FIRST, 1), ("b", FIRST, 1), (None, None, 1)]
        )
    )
    files_before = list_data_files(tmp_path)
    table.upsert(
        make_df(
            spark, TABLE_SCHEMA, [("a", FIRST, 2), ("c", SECOND, 2), (None, None, 2)]
        )
    )
    table.upsert(make_df(spark, TABLE_SCHEMA, [("a", FIRST, 3)]))
    assert values(table.read(), "id", "value") == [
        ("a", 3),
        ("b", 1),
        ("c", 2),
        (None, 2),
    ]
    assert values(table.read([SECOND]), "id") == ["c"]
    assert files_before <= list_data_files(tmp_path)


def test_upsert_skips_rows_that_differ_only_in_ignored_columns(spark, table, tmp_path):
    table.upsert(make_df(spark, TABLE_SCHEMA, [("a", FIRST, 1)]))
    files_before = list_data_files(tmp_path)
    table.upsert(make_df(spark, TABLE_SCHEMA, [("a", FIRST, 2)]), ignoring=["value"])
    assert list_data_files(tmp_path) == files_before


def test_upsert_does_not_read_other_partitions(spark, table, tmp_path):
    table.upsert(make_df(spark, TABLE_SCHEMA, [("a", FIRST, 1), ("b", SECOND, 1)]))
    for path in list_data_files(tmp_path):
        if f"day={FIRST}" in path.parts:
            path.write_text("damage made up for the test")
    table.upsert(make_df(spark, TABLE_SCHEMA, [("b", SECOND, 2)]))
    assert values(table.read([SECOND]), "id", "value") == [("b", 2)]


def test_uncommitted_version_is_ignored(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), TABLE_SCHEMA, ["id"])
    table.replace(make_df(spark, TABLE_SCHEMA, [("a", FIRST, 1)]))
    table.replace(make_df(spark, TABLE_SCHEMA, [("half", FIRST, 2)]))
    (tmp_path / "version=2" / "_SUCCESS").unlink()
    assert values(table.read(), "id") == ["a"]
    table.replace(make_df(spark, TABLE_SCHEMA, []))
    assert table.read().count() == 0
    assert [Path(folder).name for folder in table.superseded_folders()] == ["version=1"]


def test_current_version_lookup_does_not_scan_all_versions(
    spark, tmp_path, monkeypatch
):
    table = VersionedTable(spark, str(tmp_path), TABLE_SCHEMA, ["id", "day"], ["day"])
    table.replace(make_df(spark, TABLE_SCHEMA, [("a", FIRST, 1), ("b", SECOND, 1)]))
    table.replace(make_df(spark, TABLE_SCHEMA, []))
    for version in range(3, 3000):
        shutil.copy(
            tmp_path / "_versions/2.json", tmp_path / f"_versions/{version}.json"
        )
    table.replace(make_df(spark, TABLE_SCHEMA, []), clearing=[SECOND])
    locate_spy = Mock(wraps=files._locate)
    monkeypatch.setattr(files, "_locate", locate_spy)
    assert values(table.read(), "id") == ["a"] and locate_spy.call_count < 30


def test_task_output_from_killed_write_is_not_committed(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), TABLE_SCHEMA, ["id"])
    df = make_df(spark, TABLE_SCHEMA, [("a", FIRST, 1)])
    df.write.parquet(f"{tmp_path}/_temporary/0/task_1_0001_m_000000")
    table.insert_absent(df)
    assert values(table.read(), "id") == ["a"]


def test_json_table_preserves_microseconds_and_special_partition_characters(
    spark, tmp_path
):
    schema = "code STRING, time TIMESTAMP_NTZ"
    table = AppendTable(
        spark, str(tmp_path), schema, ["code"], ["code"], file_format="json"
    )
    codes = ["000100", "a/b [c]*", "50% {x,y}", "a b=c"]
    table.insert_absent(
        make_df(spark, schema, [(code, at("09:00:00.000001")) for code in codes])
    )
    table.insert_absent(make_df(spark, schema, [(code, at("10:00")) for code in codes]))
    assert values(table.read(), "code", "time") == [
        (code, at("09:00:00.000001")) for code in sorted(codes)
    ]


def test_lock_is_exclusive_and_released_on_failure(lake):
    with pytest.raises(ZeroDivisionError), lake.loading():
        with pytest.raises(LockTimeout), lake.loading():
            pass
        assert len(list(Path(lake.root, "locks", "load").iterdir())) == 1
        raise ZeroDivisionError
    with lake.loading(), lake.collecting():
        pass


def test_lock_serializes_concurrent_writers(spark, tmp_path):
    active_writers, active_counts = [], []

    def write(writer_id):
        with lock(spark, str(tmp_path), wait_seconds=60):
            active_writers.append(writer_id)
            time.sleep(0.05)
            active_counts.append(len(active_writers))
            active_writers.remove(writer_id)

    with ThreadPoolExecutor(6) as pool:
        list(pool.map(write, range(6)))
    assert active_counts == [1] * 6


def test_stale_lease_expires_and_active_lease_does_not(spark, tmp_path):
    stale_lease = tmp_path / "claim-of-a-killed-process"
    stale_lease.touch()
    with pytest.raises(LockTimeout), lock(spark, str(tmp_path), wait_seconds=0):
        pass
    with lock(spark, str(tmp_path), wait_seconds=30, lease_seconds=3):
        time.sleep(4)
        with pytest.raises(LockTimeout), lock(spark, str(tmp_path), 0, lease_seconds=3):
            pass
    assert list(tmp_path.iterdir()) == [stale_lease]


def test_staging_uses_checkpoint_dir_and_cleans_up(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    entries_before = set(checkpoint_dir.iterdir())
    with scratch.staged(spark.range(3)) as staged_df:
        assert staged_df.count() == 3
        assert len(set(checkpoint_dir.iterdir()) - entries_before) == 1
    assert set(checkpoint_dir.iterdir()) == entries_before


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(SimpleNamespace(conf={}, sparkContext=context))
