"""Link very large groups of near-duplicates without comparing their shingle sets pairwise.

A cluster's center P contains the shingles present in most of its sets. A set with d missing and e extra shingles has
distance (`drift`) d + t * e from P, where t is the Jaccard threshold. Two sets have an intersection of at least
|P| - d1 - d2 and a union of at most |P| + e1 + e2, so they must be linked if their distances sum to <= (1 - t) * |P|.

A dense group (`crowd`) consists of the sets linked by this bound. Each set is compared only once, with the center.
The bound holds for any center; a poor one only leaves more sets for the regular pairwise comparison.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.joins import skew_join
from ledgerloom.sources.scratch import materialize


def find_dense_groups(
    sets: DataFrame, clusters: DataFrame, threshold: Fraction, all_linked: bool
) -> DataFrame:
    """Return (set_id, copies, crowd, leader) for sets near the center of one of `clusters` (anchor, cluster_sets).

    The leader is the set closest to the center, and every other member is linked to it. With `all_linked`, the
    maximum distance is halved so that every pair of members is linked.
    """
    distances = materialize(
        _compute_center_distances(sets, clusters, threshold), "drifts"
    ).rows
    leaders = distances.groupBy("crowd").agg(
        F.min(F.struct("drift", "set_id")).alias("closest")
    )
    other_distance = F.col("drift" if all_linked else "closest.drift")
    return (
        skew_join(distances, leaders, "crowd", "inner")
        .filter(F.col("drift") + other_distance <= F.col("room"))
        .select("set_id", "copies", "crowd", F.col("closest.set_id").alias("leader"))
    )


def count_intra_group_links(groups: DataFrame) -> DataFrame:
    """Return (set_id, leader, links) per member, where `links` counts the documents in the group's other sets."""
    sizes = groups.groupBy("crowd").agg(F.sum("copies").alias("documents"))
    return skew_join(groups, sizes, "crowd", "inner").selectExpr(
        "set_id", "leader", "documents - copies AS links"
    )


def _compute_center_distances(
    sets: DataFrame, clusters: DataFrame, threshold: Fraction
) -> DataFrame:
    """Compute each set's center distance (`drift`) and its limit (`room`), both scaled by the threshold's denominator.

    The last shingle in a set's prefix is rare, but sorts after those from the set's own edits. The set is assigned to
    the largest cluster whose center contains it, which merges near-duplicates that were split across clusters.
    """
    postings = skew_join(sets, clusters, "anchor", "inner").withColumn(
        "shingle", F.explode("shingles")
    )
    counts = postings.groupBy(
        F.col("anchor").alias("crowd"), "cluster_sets", "shingle"
    ).count()
    majority_shingles = materialize(
        counts.filter("2 * count > cluster_sets"), "centres"
    ).rows
    # A center's size is bounded: it is less than twice the average set size in its cluster.
    centers = majority_shingles.groupBy("crowd").agg(
        F.collect_list("shingle").alias("centre")
    )
    group_lookup = majority_shingles.groupBy("shingle").agg(
        F.max(F.struct("cluster_sets", "crowd"))["crowd"].alias("crowd")
    )
    assigned = skew_join(
        sets.withColumn("shingle", F.expr("shingles[prefix_size - 1]")),
        group_lookup,
        "shingle",
        "inner",
    )

    numerator, denominator = threshold.as_integer_ratio()
    return (
        skew_join(assigned, centers, "crowd", "inner")
        .withColumn("common", F.size(F.array_intersect("shingles", "centre")))
        .withColumn(
            "drift",
            F.expr(
                f"{denominator}L * (size(centre) - common) + {numerator}L * (size - common)"
            ),
        )
        .selectExpr(
            "set_id",
            "copies",
            "crowd",
            "drift",
            f"{denominator - numerator}L * size(centre) AS room",
        )
    )
