"""Tests for warehouse table storage and the scratch directory."""

from unittest import mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ledgerloom.sources.scratch import new_scratch_path
from ledgerloom.sources.table import ConcurrentWriteError, TableNotFoundError
from ledgerloom.sources.warehouse import Warehouse
from tests.helpers import collect_sorted_rows


def test_table_names_and_rows_persist_across_sessions(spark, tmp_path):
    path = str(tmp_path / "odd [name] 100%")
    for name in ("rawAtmLocations", "_etl_log"):
        Warehouse(spark, path).table(name).append(spark.range(3))
    reopened = Warehouse(spark.newSession(), path)
    assert reopened.names() == ["_etl_log", "rawAtmLocations"]
    assert collect_sorted_rows(reopened.read("_etl_log")) == [(0,), (1,), (2,)]
    assert len(reopened.table("_etl_log").batches_where(F.col("id") == 1)) == 1
    with pytest.raises(TableNotFoundError):
        reopened.read("rawatmlocations")


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    warehouse.table("t").append(spark.range(2))
    with pytest.raises(PySparkException):
        warehouse.table("t").replace(
            spark.range(50).selectExpr("if(id = 49, raise_error('made up'), id) AS id")
        )
    assert collect_sorted_rows(warehouse.read("t")) == [(0,), (1,)]


def test_reader_keeps_snapshot_when_table_is_replaced(spark, warehouse):
    table = warehouse.table("t")
    first_batch = table.append(spark.range(2))
    snapshot_df = table.read()
    table.replace(snapshot_df.selectExpr("id + 10 AS id"))
    assert (
        collect_sorted_rows(snapshot_df),
        collect_sorted_rows(warehouse.read("t")),
    ) == ([(0,), (1,)], [(10,), (11,)])
    assert table.obsolete_folders() == [
        table.path_of(first_batch).removesuffix("/rows")
    ]


def test_concurrent_write_is_rejected(spark, warehouse):
    first_writer = warehouse.table("t")
    second_writer = warehouse.table("t")
    first_writer.append(spark.range(1))
    with pytest.raises(ConcurrentWriteError):
        second_writer.append(spark.range(5))
    assert warehouse.table("t").row_count == 1


def test_only_one_writer_commits_in_rename_race(spark, warehouse):
    first_writer = warehouse.table("t")
    second_writer = warehouse.table("t")
    original_exists = warehouse.folder._fs.exists

    def check_exists_then_write_concurrently(path):
        second_writer.folder._fs = warehouse.folder._fs
        path_exists = original_exists(path)
        first_writer.append(spark.range(1))
        return path_exists

    second_writer.folder._fs = mock.Mock(
        wraps=second_writer.folder._fs, exists=check_exists_then_write_concurrently
    )
    with pytest.raises(ConcurrentWriteError):
        second_writer.append(spark.range(5))
    assert collect_sorted_rows(warehouse.read("t")) == [(0,)]


def test_append_rejects_schema_mismatch(spark, warehouse):
    warehouse.table("t").append(spark.range(1))
    with pytest.raises(ValueError, match="no column"):
        warehouse.table("t").append(spark.range(1).selectExpr("string(id) AS id"))


def test_scratch_path_uses_checkpoint_dir_and_requires_it_on_cluster(spark):
    assert new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    cluster_session = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(cluster_session, "x")
