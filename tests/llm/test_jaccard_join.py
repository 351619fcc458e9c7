import itertools
import random
from fractions import Fraction

import pyarrow as pa
import pytest

from ledgerloom.llm import jaccard_join, shingles
from ledgerloom.llm.jaccard_join import (
    choose_size_boundary,
    drop_near_duplicates,
    jaccard_components,
)
from ledgerloom.llm.queries import near_duplicate_components
from ledgerloom.llm.set_overlaps import count_overlaps
from ledgerloom.session import create_local_df
from tests.helpers import in_order
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)


def brute_force_jaccard_components(
    texts, width=5, threshold=Fraction(3, 4)
) -> list[tuple]:
    """Return (doc_id, n_shingles, component_id, n_links) for each text, using its index as doc_id."""
    word_lists = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        {tuple(w[i : i + width]) for i in range(max(len(w) - width + 1, 1))} - {()}
        for w in word_lists
    ]
    components, link_counts = list(range(len(shingle_sets))), [0] * len(shingle_sets)
    for a, b in itertools.combinations(range(len(shingle_sets)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and overlap >= threshold * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
            min_id, max_id = sorted((components[a], components[b]))
            components = [
                min_id if component == max_id else component for component in components
            ]
    return list(
        zip(range(len(shingle_sets)), map(len, shingle_sets), components, link_counts)
    )


def generate_overlapping_texts(seed: int) -> list[str]:
    """Generate edit chains, a large near-duplicate cluster, exact duplicates, and short small-vocabulary texts."""
    rng, texts = random.Random(seed), []

    def apply_random_edit(text: str) -> str:
        words = text.split()
        index = rng.choice([0, len(words), rng.randrange(len(words))])
        words[index : index + rng.randint(0, 1)] = generate_text(
            rng, rng.randint(1, 2)
        ).split()
        return " ".join(words)

    for size in (6, 9, 14, 25, 40, 60, 120):
        texts.append(generate_text(rng, size))
        for _ in range(12):
            texts.append(apply_random_edit(texts[-1]))
    base = generate_text(rng, 70)
    shared_prefix = generate_text(rng, 20)
    texts += [apply_random_edit(base) for _ in range(120)] + [base.upper()] * 100
    texts += [
        f"{shared_prefix} {generate_text(rng, rng.randint(0, 8))}" for _ in range(40)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 14))) for _ in range(150)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "width, threshold, boundary, cell_sets",
    [(5, 0.75, None, 1024), (5, 0.75, 0, 16), (5, 0.75, 66, 16), (2, 0.4, 10**6, 64)],
    ids=["boundary by cost", "all large", "boundary inside a group", "all small"],
)
def test_components_match_brute_force_for_any_size_boundary(
    spark, width, threshold, boundary, cell_sets
):
    texts = generate_overlapping_texts(cell_sets)
    result_df = jaccard_components(
        documents(spark, texts), width, threshold, boundary, cell_sets
    )
    assert sorted(result_df.collect()) == brute_force_jaccard_components(
        texts, width, Fraction(str(threshold))
    )


def generate_near_duplicates(
    rng: random.Random, base: str, n_copies: int, max_edits: int
) -> list[str]:
    texts = []
    for _ in range(n_copies):
        words = base.split()
        for index in rng.sample(range(len(words)), rng.randint(1, max_edits)):
            words[index] = generate_text(rng, rng.randint(0, 2), "bb")
        texts.append(" ".join(words))
    return texts


@pytest.fixture
def visits(monkeypatch) -> list[int]:
    """Record the number of set-to-cell probes for each join in the test."""
    probe_counts = []
    original_link = jaccard_join._link

    def link_spy(placed_df, probes_df, threshold):
        probe_counts.append(probes_df.count())
        return original_link(placed_df, probes_df, threshold)

    monkeypatch.setattr(jaccard_join, "_link", link_spy)
    return probe_counts


@pytest.mark.parametrize("count_links, boundary", [(True, 146), (False, None)])
def test_dense_clusters_keep_links_to_other_clusters_and_outliers(
    spark, count_links, boundary
):
    rng = random.Random(5)
    base = generate_text(rng, 150)
    variant = " ".join([*base.split()[:135], generate_text(rng, 15, "cc")])
    texts = [
        *generate_near_duplicates(rng, base, 250, 2),
        *generate_near_duplicates(rng, base, 100, 8),
        *generate_near_duplicates(rng, variant, 150, 2),
    ]
    texts += [
        *generate_near_duplicates(rng, generate_text(rng, 90), 150, 3),
        *texts[:30],
        *generate_overlapping_texts(1),
        None,
        "",
    ]
    result_df = jaccard_components(
        documents(spark, texts), boundary=boundary, cell_sets=8, count_links=count_links
    )
    assert sorted(result_df.collect()) == [
        row if count_links else row[:3] for row in brute_force_jaccard_components(texts)
    ]


def test_dense_cluster_links_are_counted_without_pairwise_comparison(spark, visits):
    rng = random.Random(6)
    base = generate_text(rng, 200)
    texts = [
        *generate_near_duplicates(rng, base, 400, 2),
        f"{base} {generate_text(rng, 45, 'cc')}",
    ]
    assert sorted(
        jaccard_components(documents(spark, texts), cell_sets=16).collect()
    ) == brute_force_jaccard_components(texts)
    assert 0 < sum(visits) < 30


def test_edge_case_texts_and_exact_threshold(spark):
    at_threshold = ["a b c d e f g", "A b c d e f g h"]
    below_threshold = ["k l m n o p", "k l m n o p q"]
    texts = [
        *EDGE_CASE_TEXTS,
        f"{EDGE_CASE_TEXTS[-3]} tail",
        "É",
        "é",
        "a b",
        "a\x0bb",
        "a b",
        *at_threshold,
        *below_threshold,
    ]
    result_df = jaccard_components(
        with_conflicting_columns(
            documents(spark, texts), "set_id", "size", "component_id"
        )
    )
    assert sorted(result_df.collect()) == brute_force_jaccard_components(texts)


def test_null_and_duplicate_ids(spark):
    rows = jaccard_components(
        documents(spark, ["x y", "x y", "x y", "z", "w"], [None, 7, 7, 7, None])
    ).collect()
    assert in_order(rows) == [
        (None, 1, None, 0),
        (None, 1, 7, 2),
        (7, 1, 7, 0),
        (7, 1, 7, 2),
        (7, 1, 7, 2),
    ]


def test_empty_input_returns_no_rows(spark):
    assert jaccard_components(documents(spark, [])).collect() == []


def test_deduplication_keeps_one_row_per_component(spark):
    texts = [
        "a b c d e f g",
        "a b c d e f g h",
        "a b c d e f g h",
        "other",
        "alone",
        None,
        None,
        "",
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts, [4, 3, 3, 4, None, 8, 9, 10]), "_key_0"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [
        (10, ""),
        (3, "a b c d e f g h"),
        (4, "other"),
        (8, None),
        (9, None),
        (None, "alone"),
    ]
    assert sorted((row[:2] for row in deduplicated_df.collect()), key=str) == expected


def test_size_boundary_depends_on_posting_list_cost(spark):
    def get_boundary(*set_stats):
        schema = "size long, prefix_size int, list_entries long, cluster_sets long"
        return choose_size_boundary(create_local_df(spark, set_stats, schema))

    large_set = (1000, 252, 5000, 1)
    assert get_boundary((16, 6, 12, 1), large_set) == 0
    assert get_boundary((16, 6, 600_000, 1), large_set) == 16
    assert get_boundary((16, 6, 600_000, 100_000), large_set) == 0


def test_overlap_counts_are_exact_for_long_and_short_posting_lists():
    rng = random.Random(2)
    sets = [
        [*rng.sample(range(10), 7), *rng.sample(range(10, 3000), 40)]
        for _ in range(150)
    ] + [[]]
    counts = count_overlaps(pa.chunked_array([sets[:60]]), pa.chunked_array([sets]))
    assert counts.tolist() == [[len({*a} & {*b}) for b in sets] for a in sets[:60]]


def test_hot_shingle_does_not_skew_buckets():
    shingle_sets = dict(
        shingles.build_shingle_sets(
            pa.array([f"one two three four five {i}" for i in range(2000)]), 5
        )
    )
    bucket_sizes = [
        len(packed)
        for packed in shingles._partition_by_shingle(shingle_sets, 20)[
            "shingles"
        ].to_pylist()
    ]
    assert max(bucket_sizes) < 1.5 * min(bucket_sizes)


def test_stored_documents_match_brute_force(spark, folder, stored):
    assert sorted(
        near_duplicate_components(spark, folder).collect()
    ) == brute_force_jaccard_components([doc["text"] for doc in stored])
