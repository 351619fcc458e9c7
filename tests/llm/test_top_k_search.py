import math

import duckdb
import numpy as np
import pytest

from ledgerloom.llm.impact_index import ImpactIndex
from ledgerloom.llm.queries import nearest_vectors
from ledgerloom.llm.statements import NEAREST_VECTORS_SQL
from ledgerloom.llm.top_k_search import build_index, quantize, search
from ledgerloom.session import create_local_df
from tests.llm.corpus import get_physical_plan, with_conflicting_columns

RNG = np.random.default_rng(6)
MATRICES = {
    "dense": RNG.normal(0, 8, (600, 32)),
    "coarse impacts": RNG.normal(0, 10**7, (600, 8)),
    "many ties": RNG.integers(-1, 2, (600, 3)),
    "a third are copies": RNG.normal(0, 8, (400, 16))[np.minimum(np.arange(600), 399)],
    "all zero": np.zeros((30, 4)),
    "fewer rows than k": RNG.normal(0, 8, (5, 4)),
}


def brute_force_top_k(vectors: np.ndarray, query_ids, k: int) -> list[tuple]:
    """Return (query_id, rank, row, score) for each query's top k neighbours, using row indices as vector IDs."""
    hits = []
    for query_id in query_ids:
        scores = vectors @ vectors[query_id]
        top_rows = [
            row for row in np.argsort(-scores, kind="stable") if row != query_id
        ][:k]
        hits += [
            (query_id, rank, row, scores[row]) for rank, row in enumerate(top_rows, 1)
        ]
    return hits


def create_embeddings_df(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "vec_id long, embedding array<double>"),
        "vector",
        "shard",
        "score",
    )


@pytest.mark.parametrize("name", MATRICES)
def test_single_shard_matches_brute_force(name):
    vectors = MATRICES[name].astype(np.int64)
    ids = np.arange(len(vectors))
    actual = [
        hit
        for hits in ImpactIndex.build(ids, vectors).search(ids, vectors, 10)
        for hit in zip(*hits[:3])
    ]
    assert actual == [
        (query_id, row, score)
        for query_id, _, row, score in brute_force_top_k(vectors, ids, 10)
    ]


def test_search_terminates_early_with_exact_top_k():
    vectors = RNG.normal(0, 8, (8000, 64)).astype(np.int64)
    index = ImpactIndex.build(np.arange(8000), vectors)
    (hits,) = index.search(None, vectors[:50], 5)
    assert hits.postings_read < 0.9 * 50 * len(index.postings)
    assert (
        hits.scores.tolist()
        == (-np.sort(-vectors[:50] @ vectors.T)[:, :5]).ravel().tolist()
    )
    assert (np.diff(np.abs(index.segment_impacts)) <= 0).all()


def test_raises_on_potential_score_overflow():
    vectors = np.full((2, 2), 2**40)
    with pytest.raises(OverflowError):
        list(ImpactIndex.build(np.arange(2), vectors).search(None, vectors, 1))


def test_multiple_shards_and_query_blocks_match_brute_force(spark):
    matrix = MATRICES["a third are copies"]
    vectors_df = quantize(
        create_embeddings_df(spark, enumerate(matrix.tolist())), scale=1
    )
    result_df = search(
        build_index(vectors_df, shard_rows=100),
        vectors_df.filter("vec_id % 7 = 0"),
        20,
        block_queries=30,
    )
    assert sorted(result_df.collect()) == brute_force_top_k(
        np.floor(matrix).astype(np.int64), range(0, 600, 7), 20
    )
    assert "Cartesian" not in get_physical_plan(
        result_df
    ) and "NestedLoop" not in get_physical_plan(result_df)


def test_edge_case_vectors(spark):
    invalid_embeddings = [
        None,
        [None, 1.0],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        (0, [1.0, -0.01]),
        (1, [0.5]),
        (1, [0.5]),
        (2, []),
        (3, [0.0, 1.0, 9.0]),
        (None, [9.0, 9.0]),
    ]
    vectors_df = quantize(
        create_embeddings_df(spark, [*rows, *enumerate(invalid_embeddings, 10)])
    )
    result_df = search(
        build_index(vectors_df, shard_rows=2), vectors_df.filter("vec_id % 10 = 0"), 20
    )
    assert sorted(result_df.collect()) == [
        (0, 1, 1, 2048),
        (0, 2, 2, 0),
        (0, 3, 3, -64),
    ]


def test_empty_index_or_queries_return_no_rows(spark):
    empty_df = quantize(create_embeddings_df(spark, []))
    single_row_df = quantize(create_embeddings_df(spark, [(0, [1.0])]))
    assert search(build_index(empty_df), single_row_df, 5).collect() == []
    assert search(build_index(single_row_df), empty_df, 5).collect() == []


def test_stored_vectors_match_duckdb_reference(spark, folder):
    connection = duckdb.connect()
    connection.read_parquet(f"{folder}/embeddings.parquet").create_view("embeddings")
    assert sorted(nearest_vectors(spark, folder).collect()) == sorted(
        connection.sql(NEAREST_VECTORS_SQL).fetchall()
    )
