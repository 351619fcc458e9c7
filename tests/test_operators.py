"""Tests for the generic DataFrame operators, verified against brute-force results."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators.components import connected_components
from ledgerloom.operators.joins import join_children, skew_join
from ledgerloom.operators.merge import first_per_key, upsert
from ledgerloom.operators.ranking import add_row_numbers, get_top_rows
from ledgerloom.operators.running_total import add_running_totals
from ledgerloom.session import create_local_df, create_isolated_session
from tests.helpers import (
    assert_same_rows,
    in_order,
    find_connected_components,
    collect_sorted_rows,
)


@pytest.mark.parametrize("size", [0, 40, 3000])
def test_running_totals_handle_skew_ties_and_nulls(spark, size):
    rng = random.Random(size)
    rows = [
        (
            rng.choice(["hot", "hot", None, f"g{rng.randrange(300)}"]),
            rng.choice([None, 500, rng.randrange(1000), rng.randrange(1000)]),
            rng.choice([None, rng.randint(-9, 9)]),
        )
        for _ in range(size)
    ]

    def brute_force_running_total(group, order_value):
        sort_key = -1 if order_value is None else order_value
        amounts = [
            v
            for g, p, v in rows
            if g == group and (-1 if p is None else p) <= sort_key and v is not None
        ]
        return sum(amounts) if amounts else None

    totals_df = add_running_totals(
        create_local_df(spark, rows, "g string, p int, v int"),
        ["g"],
        ["p"],
        {"total": "v"},
    )
    assert_same_rows(
        totals_df.collect(),
        [(*row, brute_force_running_total(*row[:2])) for row in rows],
    )


@pytest.mark.parametrize(
    ("partitions", "oversampling"), [(15, 1), (31, 1), (63, 1), (125, 1), (15, 40)]
)
def test_running_totals_handle_single_large_group(
    unmerged_spark, monkeypatch, partitions, oversampling
):
    original_rand = F.rand
    monkeypatch.setattr(F, "rand", lambda seed: original_rand(seed) / oversampling)
    df = create_isolated_session(
        unmerged_spark, {"spark.sql.shuffle.partitions": partitions}
    ).range(1, 20_001)
    totals_df = add_running_totals(
        df.selectExpr("'one' AS g", "id", "1 AS v"), ["g"], ["id"], {"total": "v"}
    )
    assert collect_sorted_rows(totals_df, "id", "total") == [
        (i, i) for i in range(1, 20_001)
    ]


@pytest.mark.parametrize("partitions", [1, 7])
def test_row_numbers_follow_sort_order_regardless_of_partitioning(
    unmerged_spark, partitions
):
    rows = [(None,), ("\U0001f3e6",), ("Ａ",), *((str(i),) for i in range(500))]
    numbered_df = add_row_numbers(
        create_local_df(unmerged_spark, rows, "v string").repartition(partitions),
        "n",
        ["v"],
    )
    assert collect_sorted_rows(numbered_df, "n", "v") == [
        (i, *row) for i, row in enumerate(in_order(rows), 1)
    ]


def test_unordered_row_numbers_are_consecutive_with_duplicates_and_empty_partitions(
    spark,
):
    duplicates_df = (
        spark.range(0, 100, numPartitions=10)
        .filter("id BETWEEN 25 AND 44 OR id >= 95")
        .selectExpr("'same' AS v")
    )
    assert collect_sorted_rows(add_row_numbers(duplicates_df, "n"), "n") == [
        (i,) for i in range(1, 26)
    ]
    assert add_row_numbers(duplicates_df.limit(0), "n").count() == 0


def test_top_rows_break_ties_by_output_columns_and_rank_null_scores_last(spark):
    df = create_local_df(
        spark,
        [("b", 2), (None, 2), ("a", 2), ("c", None), ("d", 1)],
        "id string, v int",
    )
    assert get_top_rows(df, "v", ["id"], 2).collect() == [(None,), ("a",)]
    assert get_top_rows(df, "v", ["id"], 9).collect() == [
        (None,),
        ("a",),
        ("b",),
        ("d",),
        ("c",),
    ]


@pytest.mark.parametrize(
    "edges",
    [
        pytest.param([], id="none"),
        pytest.param([(node, node + 1) for node in range(600)], id="chain"),
        pytest.param(
            [(900, node) for node in range(300)] + [(950, 950)], id="star-and-loop"
        ),
        pytest.param(
            [tuple(random.Random(seed).sample(range(800), 2)) for seed in range(450)],
            id="random",
        ),
    ],
)
def test_connected_components(spark, edges):
    nodes_by_component = defaultdict(set)
    for node, component in connected_components(
        create_local_df(spark, edges, "node int, neighbour int")
    ).collect():
        nodes_by_component[component].add(node)
    assert set(map(frozenset, nodes_by_component.values())) == {
        nodes for nodes in find_connected_components(edges) if len(nodes) > 1
    }


def test_skew_joins_match_regular_joins(spark):
    left_df = create_local_df(
        spark, [("a", 1), ("a", 1), ("b", 2), (None, 3), ("", 4)], "k string, l int"
    )
    right_df = create_local_df(
        spark, [("a", 5), ("a", 6), (None, 7), ("c", 8)], "k string, r int"
    )
    for how in ("inner", "left", "left_semi", "left_anti"):
        assert collect_sorted_rows(
            skew_join(left_df, right_df, "k", how)
        ) == collect_sorted_rows(left_df.join(right_df, "k", how))
    assert collect_sorted_rows(
        join_children(left_df, right_df, "k")
    ) == collect_sorted_rows(left_df.join(right_df, "k", "left"))
    assert (None, 3, 7) in collect_sorted_rows(
        skew_join(left_df, right_df, "k", match_nulls=True)
    )


def test_first_per_key_and_upsert_treat_null_as_a_key(spark):
    versions = [(None, 2, "a"), (None, 1, "c"), (None, 1, None), ("k", 3, "b")]
    df = create_local_df(spark, versions, "k string, o int, v string")
    deduplicated_df = first_per_key(df, ["k"], ["o"])
    assert collect_sorted_rows(deduplicated_df) == [(None, 1, None), ("k", 3, "b")]
    updates_df = create_local_df(spark, [(None, 9, "z"), ("n", 0, "y")], df.schema)
    assert collect_sorted_rows(upsert(deduplicated_df, updates_df, ["k"])) == [
        (None, 9, "z"),
        ("k", 3, "b"),
        ("n", 0, "y"),
    ]
