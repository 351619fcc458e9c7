"""Tests for isolated Spark sessions and concurrent jobs."""

import pytest

from ledgerloom.session import build_session, run_in_parallel, create_isolated_session


def test_isolated_session_inherits_config_without_modifying_parent(spark):
    build_session(settings={"spark.executor.cores": "3"})
    parent = create_isolated_session(spark, {"spark.sql.shuffle.partitions": 5})
    child = create_isolated_session(parent, {"spark.sql.files.maxPartitionBytes": 99})
    assert (
        child.conf.get("spark.executor.cores"),
        child.conf.get("spark.sql.shuffle.partitions"),
    ) == ("3", "5")
    assert child.conf.get("spark.checkpoint.dir") == spark.conf.get(
        "spark.checkpoint.dir"
    )
    assert parent.conf.get("spark.sql.files.maxPartitionBytes") != "99"


def test_run_in_parallel_preserves_result_order_and_local_properties(spark):
    spark.sparkContext.setLocalProperty("load.name", "nightly")

    def run_job(size):
        return spark.range(size).count(), spark.sparkContext.getLocalProperty(
            "load.name"
        )

    assert run_in_parallel(spark, run_job, [3, 1, 2]) == [
        (3, "nightly"),
        (1, "nightly"),
        (2, "nightly"),
    ]
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(spark, lambda size: 1 / size, [1, 0])
