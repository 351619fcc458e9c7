"""Exact Jaccard similarity self-join on word shingles, using the size-aware method (Deng, Tao and Li, SIGMOD 2018).

Each set's shingles are sorted in one global order, by ascending frequency. Two sufficiently similar sets then share
at least two shingles within short prefixes (prefix filtering). Candidates are generated in one of two ways:

- A small set enumerates the two-element subsets of its prefix and is matched with small sets that share a subset.
  This is quadratic in the set size, but stays selective even when the shingles are frequent.
- A large set scans the posting lists of its prefix shingles and is matched with sets that appear at least twice.

The size boundary between small and large sets is chosen to minimize the estimated cost.

Candidate pairs are never materialized as rows. Identical sets are deduplicated first. The rest are partitioned into
cells of bounded size, with similar sets co-located, and a set probes only the cells that hold candidates. Each
cogroup returns one row per linked set. A very large group of near-duplicates is handled as a dense group (see
`crowds`), whose members are never compared pairwise.
"""

import math
from collections.abc import Callable
from fractions import Fraction
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerloom.llm.crowds import find_dense_groups, count_intra_group_links
from ledgerloom.llm.frames import (
    column,
    prepare_workers,
    sanitize_text,
    unique_column_name,
)
from ledgerloom.llm.set_overlaps import LINKS_SCHEMA, link_similar_sets
from ledgerloom.llm.shingles import (
    MAX_POSTINGS_IN_MEMORY,
    profile_shingle_set,
    find_shared_shingles,
)
from ledgerloom.operators.components import connected_components
from ledgerloom.operators.joins import skew_join
from ledgerloom.session import freeing_shuffles, get_shuffle_partitions
from ledgerloom.sources.scratch import materialize

SHINGLE_WIDTH = 5
JACCARD_THRESHOLD = 0.75
SETS_PER_CELL = 1024
SHINGLES_PER_CELL = 2**19
# For clusters of up to this many cells, comparing sets directly is faster than detecting a dense group.
DENSE_GROUP_CELLS = 8
# Write intermediate results as one file per this many in-memory loads of shingles, not one per shuffle partition.
LOADS_PER_FILE = 2
# Shuffling and joining one key costs about as much as scanning this many posting list entries within a task.
KEY_COST = 100


def jaccard_components(
    docs: DataFrame,
    width: int = SHINGLE_WIDTH,
    threshold: float = JACCARD_THRESHOLD,
    boundary: int | None = None,
    cell_sets: int = SETS_PER_CELL,
    text: str = "text",
    doc_id: str = "doc_id",
    count_links: bool = True,
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, n_links) for every row, based on its full text.

    Two rows are linked if their sets of `width`-word shingles have a Jaccard similarity of at least `threshold`
    (inclusive). `component_id` is the smallest id in the row's connected component. Sets of up to `boundary` shingles
    are treated as small. The boundary defaults to a cost-based estimate and affects only performance.

    A large group of near-duplicates takes linear time as long as its members lie within about half the allowed
    distance of their common core. If `count_links` is False, `n_links` is omitted and this extends to the full distance.

    A text that is null or has no words has an empty set and no links. Duplicate rows are preserved and linked to each
    other. Rows with a null id are included, but a non-null id always takes precedence as `component_id`. Empty input
    gives an empty result. Other columns are ignored.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "The width must be at least 1, and the threshold above 0 and at most 1"
        )
    spark = docs.sparkSession
    ratio = Fraction(threshold).limit_denominator(10**6)
    prepare_workers(spark)
    texts = docs.select(
        column(doc_id).alias("doc_id"), sanitize_text(text).alias("text")
    )
    with freeing_shuffles(spark):
        profiled = texts.select(
            "doc_id", profile_shingle_set(F.col("text"), width).alias("set")
        ).select("doc_id", "set.*")
        doc_sets = materialize(profiled, "shingle-sets").rows
        n_loads = math.ceil(
            (doc_sets.agg(F.sum("size")).first()[0] or 0) / MAX_POSTINGS_IN_MEMORY
        )

        def checkpoint(df: DataFrame) -> DataFrame:
            n_files = max(
                spark.sparkContext.defaultParallelism, n_loads // LOADS_PER_FILE
            )
            return materialize(df.coalesce(n_files), "jaccard-join").rows

        by_set = doc_sets.where("size > 0").groupBy("set_id", "size")
        sets = checkpoint(
            by_set.agg(F.count("*").alias("copies"), F.min("doc_id").alias("first_id"))
        )
        shared_shingles = find_shared_shingles(
            texts.select("text"), width, max(get_shuffle_partitions(spark), n_loads)
        )
        min_overlap = F.expr(
            f"(size * {ratio.numerator} + {ratio.denominator - 1}) div {ratio.denominator}"
        )
        sized_sets = shared_shingles.join(sets.drop("first_id"), "set_id").withColumn(
            "least_overlap", min_overlap
        )
        candidates = checkpoint(sized_sets.where("size(shingles) >= least_overlap"))

        links = _find_links(
            checkpoint(_order_shingles_by_frequency(candidates, cell_sets)),
            ratio,
            boundary,
            count_links,
            checkpoint,
        )
        components = checkpoint(
            _assign_component_ids(checkpoint(_assign_components(sets, links)))
        )
    result = skew_join(doc_sets, components, "set_id").selectExpr(
        "doc_id",
        "size AS n_shingles",
        "coalesce(component_id, doc_id) AS component_id",
        "coalesce(n_links, 0) AS n_links",
    )
    return result if count_links else result.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame,
    width: int = SHINGLE_WIDTH,
    threshold: float = JACCARD_THRESHOLD,
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Keep the row with the smallest id (nulls first) in each component, with all its columns.

    Rows without words have no links and are kept. Of rows with the same id and text, an arbitrary one is kept.
    """
    key_col = unique_column_name(docs, "key")
    row_number_col = unique_column_name(docs, "number")
    keyed = docs.withColumn(
        key_col,
        F.struct(column(doc_id).alias("id"), F.xxhash64(column(text)).alias("content")),
    )
    components = jaccard_components(
        keyed, width, threshold, text=text, doc_id=key_col, count_links=False
    )
    canonical_keys = (
        components.where("doc_id = component_id")
        .select(F.col("doc_id").alias(key_col))
        .distinct()
    )
    numbered = keyed.withColumn(
        row_number_col,
        F.row_number().over(Window.partitionBy(key_col).orderBy(key_col)),
    )
    return (
        numbered.where(F.col(row_number_col) == 1)
        .join(canonical_keys, key_col, "left_semi")
        .drop(key_col, row_number_col)
    )


def choose_size_boundary(sets: DataFrame) -> int:
    """Return the lowest-cost size boundary between subset enumeration (up to it) and posting list scans (above it).

    The cost model takes a posting list's length to be its shingle's frequency, and approximates the number of sets
    sharing a subset by the cluster size.
    """
    savings_by_size = (
        sets.groupBy(F.expr("bigint(pow(2, ceil(4 * log2(size)) / 4)) AS size_class"))
        .agg(
            F.sum(F.expr(f"prefix_size * {KEY_COST}D + list_entries")).alias(
                "scanning"
            ),
            F.sum(
                F.expr(
                    f"prefix_size / 2 * (prefix_size - 1) * ({KEY_COST} + cluster_sets)"
                )
            ).alias("enumerating"),
        )
        .selectExpr("size_class", "scanning - enumerating")
    )
    sizes, savings = zip((0, 0.0), *sorted(savings_by_size.collect()))
    cumulative_savings = list(accumulate(savings))
    return sizes[cumulative_savings.index(max(cumulative_savings))]


def _order_shingles_by_frequency(candidates: DataFrame, cell_sets: int) -> DataFrame:
    """Sort each set's shingles by their frequency among the candidates, and compute its prefix statistics.

    Shingles unique to one set would sort first in its prefix and never match, so they are dropped from both the set
    and the prefix. `anchor` is the minimum hash beyond the prefix, which similar sets are likely to share.
    """
    postings = candidates.select("set_id", F.explode("shingles").alias("shingle"))
    frequencies = postings.groupBy("shingle").count().where("count > 1")
    ranked = (
        skew_join(postings, frequencies, "shingle", "inner")
        .repartition("set_id")
        .groupBy("set_id")
        .agg(F.sort_array(F.collect_list(F.struct("count", "shingle"))).alias("ranked"))
    )
    return (
        ranked.join(candidates.drop("shingles"), "set_id")
        .withColumn("spare", F.expr("int(size(ranked) - least_overlap)"))
        .where("spare >= 0")
        .withColumns(
            {
                "shingles": F.col("ranked.shingle"),
                "prefix_size": F.expr("least(spare + 2, size(ranked))"),
                "list_entries": F.expr(
                    "aggregate(slice(ranked.count, 1, spare + 2), 0L, (sum, n) -> sum + n)"
                ),
                "anchor": F.expr(
                    "array_min(slice(ranked.shingle, spare + 1, size(ranked)))"
                ),
                "volume": F.expr(
                    f"greatest(size(ranked), {SHINGLES_PER_CELL // cell_sets})"
                ),
            }
        )
        .drop("ranked", "spare")
    )


def _find_links(
    ordered_sets: DataFrame,
    threshold: Fraction,
    boundary: int | None,
    count_links: bool,
    checkpoint: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return (set_id, leader, links) edges that span every component. With `count_links`, each link is counted once."""
    large_clusters = _compute_cluster_sizes(ordered_sets).where(
        F.col("parts") > DENSE_GROUP_CELLS
    )
    if large_clusters.isEmpty():
        placed = checkpoint(_assign_cells(ordered_sets, boundary))
        return checkpoint(
            _link(placed, checkpoint(_find_candidate_cells(placed)), threshold)
        )

    dense_groups = checkpoint(
        find_dense_groups(
            ordered_sets, large_clusters, threshold, all_linked=count_links
        )
    )
    with_groups = ordered_sets.join(
        dense_groups.select("set_id", "crowd"), "set_id", "left"
    )
    reanchored = with_groups.withColumn(
        "anchor", F.expr("nvl2(crowd, xxhash64(crowd), anchor)")
    )
    placed = checkpoint(_assign_cells(reanchored, boundary))
    cross_group_links = _link(
        placed, checkpoint(_find_cross_group_candidate_cells(placed)), threshold
    )
    return checkpoint(cross_group_links).unionByName(
        checkpoint(count_intra_group_links(dense_groups))
    )


def _compute_cluster_sizes(ordered_sets: DataFrame) -> DataFrame:
    return ordered_sets.groupBy("anchor").agg(
        F.count("*").alias("cluster_sets"), _required_cell_count().alias("parts")
    )


def _assign_cells(ordered_sets: DataFrame, boundary: int | None) -> DataFrame:
    """Add `is_small` and `cell`. Sets with the same anchor form a cluster, which is split into as many cells as needed.

    A set only probes cells whose id is at least its own cell's. The high bits of the id therefore make large sets
    probe the posting lists of small sets, and sets in small clusters probe large clusters.
    """
    sets = skew_join(
        ordered_sets, _compute_cluster_sizes(ordered_sets), "anchor", "inner"
    )
    boundary = choose_size_boundary(sets) if boundary is None else boundary
    cell_expr = (
        "shiftleft(bigint(is_small), 62) | shiftleft(bigint(log2(cluster_sets)), 56)"
        " | shiftrightunsigned(xxhash64(anchor, pmod(xxhash64(set_id), parts)), 8)"
    )
    return (
        sets.withColumn(
            "is_small", F.expr(f"size <= {boundary} AND least_overlap >= 2")
        )
        .withColumns(
            {
                "cell": F.expr(cell_expr),
                "needs": F.expr("if(is_small, 1, least(least_overlap, 2))"),
            }
        )
        .withColumn("prefix", F.expr("slice(shingles, 1, prefix_size)"))
    )


def _required_cell_count() -> Column:
    return F.ceil(F.sum("volume") / SHINGLES_PER_CELL)


def _prefix_pair_hashes() -> Column:
    """Return a hash of each two-element subset of a small set's prefix, or an empty array for a large set."""
    pairs_expr = "transform(prefix, (second, at) -> transform(slice(prefix, 1, at), first -> xxhash64(first, second)))"
    return F.expr(f"if(is_small, flatten({pairs_expr}), array())")


def _index_keys() -> Column:
    return F.concat("prefix", _prefix_pair_hashes())


def _probe_keys() -> Column:
    return F.when(F.col("is_small"), _prefix_pair_hashes()).otherwise(F.col("prefix"))


def _find_candidate_cells(placed: DataFrame) -> DataFrame:
    return _select_candidate_cells(
        skew_join(
            _explode_probe_keys(placed), _build_inverted_index(placed), "key", "inner"
        )
    )


def _find_cross_group_candidate_cells(placed: DataFrame) -> DataFrame:
    """Find candidate cells, splitting posting lists by dense group so a set skips its own group's cells in one step."""
    index = _build_inverted_index(
        placed.withColumnRenamed("crowd", "host_crowd"), "host_crowd"
    )
    group_matches = skew_join(
        _explode_probe_keys(placed),
        index.select("key", "host_crowd").distinct(),
        "key",
        "inner",
    )
    cross_group = group_matches.where("coalesce(crowd <> host_crowd, true)")
    return _select_candidate_cells(
        skew_join(cross_group, index, ["key", "host_crowd"], "inner", match_nulls=True)
    )


def _explode_probe_keys(placed: DataFrame) -> DataFrame:
    return placed.withColumn("key", F.explode(_probe_keys()))


def _build_inverted_index(placed: DataFrame, *group_cols: str) -> DataFrame:
    """Map each key to cells rather than sets, which keeps the posting lists of near-duplicates short."""
    return (
        placed.withColumn("key", F.explode(_index_keys()))
        .groupBy("key", *group_cols, F.col("cell").alias("host"))
        .agg(
            F.max("size").alias("largest"), F.min("least_overlap").alias("least_asked")
        )
    )


def _select_candidate_cells(matches: DataFrame) -> DataFrame:
    """Return (set_id, volume, host, is_home) for each cell that passes the size filter and has enough of a set's keys."""
    return (
        matches.where(
            "cell <= host AND largest >= least_overlap AND least_asked <= size"
        )
        .groupBy("set_id", "volume", "needs", "host", F.expr("cell = host AS is_home"))
        .count()
        .where("count >= needs")
        .select("set_id", "volume", "host", "is_home")
    )


def _link(placed: DataFrame, visits: DataFrame, threshold: Fraction) -> DataFrame:
    """Compare each cell's sets with the sets that probe it.

    A cell with too many probes is salted: it is replicated for each `lane`, and its probes are split among the lanes.
    """

    def link_cell(indexed_sets: pa.Table, probe_sets: pa.Table) -> pa.Table:
        return link_similar_sets(indexed_sets, probe_sets, threshold)

    # Both sets of a same-cell pair probe that cell, so a cell probed only by one of its own sets has no pairs.
    has_pairs = F.expr("count(*) > 1 OR NOT bool_and(is_home) AS has_pairs")
    salt_counts = (
        visits.groupBy("host")
        .agg(_required_cell_count().alias("lanes"), has_pairs)
        .where("has_pairs")
    )
    common_cols = ("host", "lane", "set_id", "size", "copies", "shingles")
    indexed_sets = (
        placed.withColumnRenamed("cell", "host")
        .join(salt_counts, "host")
        .withColumn("lane", F.expr("explode(sequence(0L, lanes - 1))"))
        .select(*common_cols, _index_keys().alias("keys"))
    )
    probe_sets = (
        skew_join(
            skew_join(visits, salt_counts, "host", "inner"), placed, "set_id", "inner"
        )
        .withColumn("lane", F.expr("pmod(xxhash64(host, set_id), lanes)"))
        .select(*common_cols, _probe_keys().alias("keys"), "needs", "is_home")
    )
    # Both sides derive from the same DataFrame, so re-alias one side to avoid ambiguous columns in the cogroup.
    cogrouped = indexed_sets.groupBy("host", "lane").cogroup(
        probe_sets.toDF(*probe_sets.columns).groupBy("host", "lane")
    )
    return cogrouped.applyInArrow(link_cell, from_arrow_schema(LINKS_SCHEMA))


def _assign_components(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Return the sets that have duplicates or links, with their `component` and per-document `n_links`."""
    components = connected_components(
        links.selectExpr("set_id AS node", "leader AS neighbour")
    )
    return (
        sets.join(
            links.groupBy("set_id").agg(F.sum("links").alias("links")), "set_id", "left"
        )
        .where("copies > 1 OR links > 0")
        .join(components.withColumnRenamed("node", "set_id"), "set_id", "left")
        .withColumns(
            {
                "component": F.coalesce("component", "set_id"),
                "n_links": F.expr("copies - 1 + nvl(links, 0)"),
            }
        )
    )


def _assign_component_ids(sets: DataFrame) -> DataFrame:
    component_ids = sets.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    return skew_join(sets, component_ids, "component", "inner").select(
        "set_id", "component_id", "n_links"
    )
