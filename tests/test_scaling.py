"""Tests that plans stay distributed when auto-broadcast is disabled and a hot key holds a third of the rows."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerloom.entities import ACCOUNTS, PENDING_TRANSACTIONS
from ledgerloom.jobs.derived import write_monthly_balances
from ledgerloom.operators.joins import join_children, skew_join
from ledgerloom.operators.merge import get_new_key_versions
from ledgerloom.operators.running_total import add_running_totals
from ledgerloom.queries import analytics, dashboard, derivations, quality
from ledgerloom.queries.catalog import QUERIES
from ledgerloom.session import create_isolated_session
from ledgerloom.sources.warehouse import Warehouse
from tests.helpers import get_final_plan, collect_sorted_rows

ROW_COUNT = 60_000
READ_ONLY_QUERIES = [
    name
    for name, query in QUERIES.items()
    if query.__module__
    in {module.__name__ for module in (analytics, dashboard, derivations, quality)}
]


@pytest.fixture(scope="module")
def cluster(unmerged_spark):
    """Return a session with Spark's default join handling and size thresholds low enough to treat small tables as large."""
    return create_isolated_session(
        unmerged_spark,
        {
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        },
    )


@pytest.fixture
def skewed(cluster):
    ids_df = cluster.range(0, ROW_COUNT, numPartitions=16)
    return ids_df.selectExpr(
        "if(id % 3 = 0, 'hot', string(id)) AS k", "xxhash64(id) AS v"
    )


def get_largest_task_share(df) -> float:
    rows_per_task = Counter(
        row.task for row in df.withColumn("task", F.spark_partition_id()).collect()
    )
    return max(rows_per_task.values()) / rows_per_task.total()


def test_skew_join_distributes_hot_key_unlike_regular_join(skewed):
    key_counts_df = skewed.groupBy("k").count()
    assert get_largest_task_share(skewed.join(key_counts_df, "k", "left")) > 0.33
    assert get_largest_task_share(skew_join(skewed, key_counts_df, "k")) < 0.1


def test_join_children_distributes_hot_parent_key(skewed):
    assert (
        get_largest_task_share(
            join_children(skewed.select("k").distinct(), skewed, "k")
        )
        < 0.1
    )


def test_get_new_key_versions_distributes_hot_key(skewed):
    existing_keys_df = skewed.filter("k LIKE '1%'").select("k").distinct()
    assert (
        get_largest_task_share(get_new_key_versions(skewed, existing_keys_df, ["k"]))
        < 0.1
    )


@pytest.mark.parametrize(
    "order", ["v", "0"], ids=["hot group", "hot group that is one tie"]
)
def test_running_totals_distribute_skewed_group(skewed, order):
    df = skewed.selectExpr("k", f"{order} AS place", "1 AS amount")
    assert (
        get_largest_task_share(
            add_running_totals(df, ["k"], ["place"], {"total": "amount"})
        )
        < 0.1
    )


def test_monthly_balances_parallelism_scales_with_row_count(
    unmerged_spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("ledgerloom.session.ROWS_PER_TASK", 200, raising=False)
    session = create_isolated_session(
        unmerged_spark, {"spark.sql.shuffle.partitions": 1}
    )
    warehouse = Warehouse(session, str(tmp_path))
    original_conf = session.conf.getAll
    ids_df = session.range(400).selectExpr(
        "string(id) AS account_id", "TIMESTAMP_NTZ '2026-02-01 09:00:00' AS time"
    )
    warehouse.table(ACCOUNTS.raw_table).append(
        ids_df.selectExpr("account_id", "50 AS balance", "time AS _imported_at")
    )
    warehouse.table(PENDING_TRANSACTIONS.staging_table).append(
        ids_df.selectExpr("account_id", "-7 AS amount", "time AS created_date")
    )
    balances_df = write_monthly_balances(warehouse, warehouse, "2026-01", "2026-03")
    assert collect_sorted_rows(
        balances_df.groupBy(balances_df.columns[1:]).count()
    ) == [
        ("2026-01", 50, 50, 50, 50, 400),
        ("2026-02", 43, 43, 43, 43, 400),
        ("2026-03", 43, 43, 43, 43, 400),
    ]
    assert (
        max(
            row_count
            for _, row_count in balances_df.select(F.input_file_name().alias("f"))
            .groupBy("f")
            .count()
            .collect()
        )
        < 100
    )
    assert session.conf.getAll == original_conf


@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_plans_have_no_cross_join_global_window_or_row_at_a_time_udf(
    cluster, extracts, name
):
    plan = (
        QUERIES[name](cluster, extracts["awkward"])
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
    assert not re.search(r"Window .*\n.*Sort .*\n.*Exchange SinglePartition", plan)


@pytest.mark.parametrize(
    ("query", "scan"),
    [
        (dashboard.customer_search, "PushedFilters: [IsNotNull(name), In(segment"),
        (quality.raw_duplicate_keys, "ReadSchema: struct<customer_id:string>"),
        (derivations.id_high_water_marks, "ReadSchema: struct<loan_id:string>"),
    ],
)
def test_scans_use_predicate_pushdown_and_column_pruning(spark, extracts, query, scan):
    verbose_session = create_isolated_session(
        spark, {"spark.sql.maxMetadataStringLength": 1000}
    )
    assert scan in get_final_plan(query(verbose_session, extracts["awkward"]))


def test_top_customers_per_segment_applies_group_limit_before_shuffle(spark, extracts):
    plan = get_final_plan(
        analytics.top_customers_per_segment(spark, extracts["awkward"])
    )
    assert re.search("WindowGroupLimit.*Partial", plan)


@pytest.mark.parametrize(
    ("name", "most_scans", "most_shuffles"),
    [
        ("premium_customer_holdings", 7, 10),
        ("risk_exposure", 3, 13),
        ("customer_lifetime_value", 3, 11),
        ("dashboard_kpi_cards", 8, 19),
    ],
)
def test_scan_and_shuffle_counts_are_bounded_without_broadcasts(
    cluster, extracts, name, most_scans, most_shuffles
):
    plan = get_final_plan(QUERIES[name](cluster, extracts["realistic"])).partition(
        "Initial Plan"
    )[0]
    assert plan.count("FileScan") <= most_scans
    assert plan.count("- Exchange ") <= most_shuffles
