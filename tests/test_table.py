"""Tests for atomic table writes and for scratch directory sharing and cleanup."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from fundlake import session
from fundlake.sources.parquet import read_parquet, write_parquet
from fundlake.sources.table import Table
from tests.builders import make_df
from tests.compare import assert_rows

SCHEMA = "name string, value int"
SPECIAL_CHARACTER_NAMES = ["a b%20.csv", "x=[1]*.csv", "é+:?.csv", "007"]


@pytest.fixture
def by_name(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"), partition_by=F.col("name"))


def test_append_resolves_columns_by_name(spark, by_name):
    by_name.append(make_df(SCHEMA, [("a", 1)]))
    by_name.append(make_df("value long, name string", [(2, "b")]))
    appended_df = by_name.append(make_df("name string", [("c",)]))
    assert_rows(appended_df, [("c", None)])
    assert_rows(read_parquet(spark, by_name.path), [("a", 1), ("b", 2), ("c", None)])


def test_replace_handles_special_characters_in_partition_values(by_name):
    by_name.append(
        make_df(
            SCHEMA,
            [(name, 1) for name in [*SPECIAL_CHARACTER_NAMES, "kept", "emptied"]],
        )
    )
    snapshot_df = by_name.read()
    new_rows = [(name, 2) for name in SPECIAL_CHARACTER_NAMES]
    by_name.replace(make_df(SCHEMA, new_rows), [*SPECIAL_CHARACTER_NAMES, "emptied"])
    assert_rows(by_name.read(), [*new_rows, ("kept", 1)])
    assert_rows(by_name.read(SPECIAL_CHARACTER_NAMES), new_rows)
    assert {row.value for row in snapshot_df.collect()} == {1}


def test_failed_write_leaves_rows_and_metadata_unchanged(spark, by_name):
    by_name.append(make_df(SCHEMA, [("a", 1)]), {"progress": 1})
    value = F.when(F.col("id") < 7, F.col("id")).otherwise(
        F.raise_error("a task fails")
    )
    failing_df = spark.range(8).select(F.lit("a").alias("name"), value.alias("value"))
    with pytest.raises(PySparkException, match="a task fails"):
        by_name.replace(failing_df, notes={"progress": 2}, spread=False)
    assert_rows(by_name.read(), [("a", 1)])
    assert by_name.note("progress") == 1


def test_commit_marker_records_only_its_own_batch(by_name, tmp_path):
    for batch_number in range(4):
        by_name.append(
            make_df(SCHEMA, [("a", batch_number)]), {f"note {batch_number}": True}
        )
    _, *later_markers = sorted((tmp_path / "table" / "_committed").glob("*.json"))
    assert len({marker.stat().st_size for marker in later_markers}) == 1
    assert (by_name.read().count(), by_name.note("note 0")) == (4, True)


def test_external_files_are_read_but_never_modified(by_name, tmp_path):
    source_dir = tmp_path / "source"
    df = make_df(SCHEMA, [("a", 1), ("b", 1)])
    df.write.parquet(str(source_dir))
    original_contents = {path: path.read_bytes() for path in source_dir.iterdir()}
    by_name.create(df.schema, adopt=str(source_dir)).replace(
        make_df(SCHEMA, [("b", 2)]), ["b"]
    )
    assert_rows(by_name.read(), [("a", 1), ("b", 2)])
    assert_rows(by_name.read(["a"]), [("a", 1)])
    assert {
        path: path.read_bytes() for path in source_dir.iterdir()
    } == original_contents


def test_table_supports_hadoop_only_file_system(spark, tmp_path):
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.shared.link./mount", tmp_path.as_uri())
    viewfs_table = Table(
        spark, "viewfs://shared/mount/table [1]", partition_by=F.col("name")
    )
    viewfs_table.append(make_df(SCHEMA, [("a", 1), ("b", 1)]))
    viewfs_table.replace(make_df(SCHEMA, [("b", 2)]), ["b"])
    assert_rows(read_parquet(spark, viewfs_table.path), [("a", 1), ("b", 2)])


def test_write_parquet_overwrites_tables_but_not_other_directories(spark, tmp_path):
    write_parquet(spark.range(2), str(tmp_path / "plain"))
    with pytest.raises(FileExistsError, match="already exists"):
        write_parquet(spark.range(5), str(tmp_path))
    assert_rows(write_parquet(spark.range(1), str(tmp_path / "plain")), [(0,)])


def test_temporary_scratch_uses_shared_dir_and_deletes_only_its_own_files(spark):
    outer_df = session.materialize(spark.range(3), "kept")
    with session.temporary_scratch(spark):
        temp_file = session.materialize(spark.range(3), "passing").inputFiles()[0]
    shared_dir = (
        spark.conf.get(session.SCRATCH_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert shared_dir.removeprefix("file:") in temp_file
    assert not Path(temp_file.removeprefix("file:")).exists()
    assert outer_df.count() == 3
