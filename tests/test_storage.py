"""Tests that table commits are atomic and previously written files are immutable."""

from datetime import date
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext

from tests.comparing import rows
from tests.store import Stopped, july
from tillhouse.operators.merging import reduced_per_key
from tillhouse.operators.rows import create_literal_df
from tillhouse.storage import scratch
from tillhouse.storage.files import HadoopFiles
from tillhouse.storage.table import TableLayout, TableNotFoundError, Seed, Table

JUNE_30 = date(2026, 6, 30)


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda seed=None, **layout: Table(
        spark, f"{tmp_path}/layer/table", TableLayout(**layout), seed
    )


def dated(spark, *pairs):
    return create_literal_df(
        spark,
        [{"day": day, "value": value} for day, value in pairs],
        "day date, value string",
    )


def test_table_does_not_exist_before_first_write_or_after_drop(spark, open_table):
    table = open_table()
    with pytest.raises(TableNotFoundError):
        table.read()
    version = table.replace(spark.range(3), {"cursor": 7})
    assert open_table().state == {"cursor": 7}
    table.drop()
    assert not open_table().exists() and open_table().state == {}
    assert table.count(version) == table.read(version).count() == 3


def test_reads_are_snapshot_isolated_and_new_reads_see_latest_version(
    spark, open_table
):
    reader, writer = open_table(), open_table()
    writer.replace(spark.range(2))
    snapshot_df = reader.read()
    writer.replace(spark.range(5, 6))
    writer.append(spark.range(6, 7))
    assert rows(snapshot_df) == [(0,), (1,)]
    assert rows(reader.read()) == [(5,), (6,)]
    assert [Path(folder).name[:8] for folder in reader.superseded_folders()] == [
        "00000001"
    ]


def test_interrupted_or_failed_write_preserves_existing_rows(
    spark, open_table, stop_before
):
    table = open_table()
    table.replace(spark.range(1))
    stop_before("layer.table")
    with pytest.raises(Stopped):
        table.append(spark.range(1, 2))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.replace(spark.range(0, 4, 1, 4).selectExpr("6 div (id - 3) AS id"))
    assert rows(open_table().read()) == [(0,)]
    table.append(spark.range(1, 2))
    assert rows(open_table().read()) == [(0,), (1,)]


def test_task_retries_do_not_double_count_rows(spark, open_table):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("the executor is gone")

    flaky_df = spark.range(0, 40, 1, 4).mapInArrow(fail_first_attempt, "id bigint")
    table = open_table(day_column="day")
    version = table.replace(
        flaky_df.selectExpr("id", "DATE '2026-06-30' + int(id % 2) AS day")
    )
    assert table.count() == 40 and version.days == {JUNE_30, july(1)}
    assert rows(table.read(), "id") == [(i,) for i in range(40)]


def test_published_version_cannot_be_overwritten(spark, tmp_path):
    files = HadoopFiles(spark)
    files.create_text(f"{tmp_path}/1.json", "first")
    with pytest.raises(FileExistsError):
        files.create_text(f"{tmp_path}/1.json", "second")
    assert files.read_text(f"{tmp_path}/1.json") == "first"


def test_seed_is_read_in_place(spark, tmp_path, open_table):
    spark.range(2).write.parquet(f"{tmp_path}/seed")
    seed_files = sorted((tmp_path / "seed").iterdir())
    table = open_table(Seed(f"{tmp_path}/seed", "id bigint"))
    seed_version = table.current()
    table.append(spark.range(2, 3))
    assert rows(table.read_marking_new(since=seed_version)) == [
        (0, False),
        (1, False),
        (2, True),
    ]
    table.drop()
    assert not table.exists() and sorted((tmp_path / "seed").iterdir()) == seed_files


def test_replace_days_overwrites_only_specified_days(spark, open_table):
    table = open_table(day_column="day")
    table.replace(
        dated(spark, (JUNE_30, "a"), (july(1), "b"), (july(2), "c"), (None, "d"))
    )
    table.replace_days(dated(spark, (july(1), "B"), (july(3), "E")), [july(1), july(2)])
    assert rows(table.read()) == [
        (None, "d"),
        (JUNE_30, "a"),
        (july(1), "B"),
        (july(3), "E"),
    ]
    table.replace_days(dated(spark, (july(2), "C")), [None, july(3)])
    assert rows(table.read()) == [(JUNE_30, "a"), (july(1), "B"), (july(2), "C")]
    assert table.count() == 3 and table.current().days == {JUNE_30, july(1), july(2)}


def test_reading_by_day_prunes_month_partitions(spark, open_table):
    table = open_table(day_column="day")
    table.replace(
        dated(spark, (JUNE_30, "a"), (july(1), "b"), (july(2), "c"), (None, "d"))
    )
    assert rows(table.read(days=[july(2), None])) == [(None, "d"), (july(2), "c")]
    assert rows(table.read(days=[])) == []
    assert {
        Path(path).parent.name for path in table.read(days=[july(2)]).inputFiles()
    } == {"_month=2026-07"}


def test_upserts_are_merged_on_read_and_periodically_compacted(spark, open_table):
    table = open_table(key="id")
    table.replace(spark.range(10).selectExpr("id", "0 AS turn"))
    part_counts = []
    for i in range(1, 10):
        part_counts.append(
            len(
                table.upsert(
                    spark.range(i, i + 2).selectExpr("id", f"{i} AS turn")
                ).parts
            )
        )
    assert part_counts == [2, 3, 4, 5, 6, 7, 8, 1, 2]
    assert (
        rows(table.read()) == [(key, min(key, 9)) for key in range(11)]
        and table.count() == 11
    )


def test_small_upserts_are_compacted_without_reading_base_files(spark, open_table):
    table = open_table(key="id", combine=partial(reduced_per_key, key="id", how={}))
    base_dir = Path(
        table.path,
        "data",
        table.replace(spark.range(1000).selectExpr("id", "1L AS visits"))
        .parts[0]
        .folder,
    )
    original_contents = {file: file.read_bytes() for file in base_dir.glob("*.parquet")}
    for file in original_contents:
        # Corrupt the Parquet file so that any attempt to read it fails.
        file.write_bytes(b"ruined")
    part_counts = [
        len(table.upsert(spark.range(i % 2 + 1).selectExpr("id", "1L AS visits")).parts)
        for i in range(12)
    ]
    for file, content in original_contents.items():
        file.write_bytes(content)
    assert max(part_counts) == 8 and rows(table.read().filter("id < 3")) == [
        (0, 13),
        (1, 7),
        (2, 1),
    ]


def test_compaction_preserves_deletes_and_row_versions(spark, open_table):
    table = open_table(key="id")
    table.replace(spark.range(1000))
    table.upsert(spark.range(0), emptied=spark.range(1))
    versions = [table.upsert(spark.range(i, i + 1)) for i in range(1, 9)]
    assert len(versions[-1].parts) < 8 and table.count() == 999
    assert rows(table.written_after(versions[4].number)) == [(6,), (7,), (8,)]


def test_intermediate_results_are_materialized_in_shared_folder(spark):
    shared_dir = scratch.get_shared_folder(spark).removeprefix("file:")
    assert all(
        shared_dir in path for path in scratch.materialize(spark.range(3)).inputFiles()
    )


def test_short_lived_scratch_deletes_only_files_created_in_its_scope(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.short_lived_scratch(spark):
        temp_files = scratch.materialize(spark.range(3)).inputFiles()
    assert temp_files and not any(map(HadoopFiles(spark).exists, temp_files))
    assert outer_df.count() == scratch.materialize(spark.range(3)).count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(session)
    session.conf["spark.checkpoint.dir"] = "hdfs:///shared"
    assert scratch.get_shared_folder(session) == "hdfs:///shared"
