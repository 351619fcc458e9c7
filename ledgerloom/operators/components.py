"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into its lowest-ranked neighbour and drops the resulting self-loops.
Ranks are re-randomised on each iteration, so even a long chain shrinks by a constant fraction every time.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.joins import skew_join
from ledgerloom.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for each endpoint of the (node, neighbour) edges.

    A component is identified by one of its nodes. Self-loops are ignored, so a node linked only to itself is omitted.
    """
    remaining_edges = materialize(_normalize_edges(edges), "edges")
    merges = []
    while remaining_edges.size:
        merges.append(_choose_merges(remaining_edges.rows, len(merges)))
        remaining_edges = materialize(
            _contract(remaining_edges.rows, merges[-1]), "edges"
        )

    components = (
        merges.pop()
        if merges
        else remaining_edges.rows.withColumnRenamed("neighbour", "component")
    )
    for mapping in reversed(merges):
        final_labels = components.selectExpr("node AS component", "component AS final")
        components = skew_join(mapping, final_labels, "component").selectExpr(
            "node", "coalesce(final, component) AS component"
        )
    return components


def _choose_merges(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-ranked node among itself and its neighbours."""

    def with_rank(node_col: str):
        # The first iteration ranks by node value, which collapses any star centred on its smallest node in one step.
        rank = F.xxhash64(F.lit(seed), node_col) if seed else F.lit(0)
        return F.struct(rank.alias("rank"), F.col(node_col).alias("node"))

    endpoints = edges.select(
        F.explode(F.array("node", "neighbour")).alias("end"),
        F.least(with_rank("node"), with_rank("neighbour")).alias("choice"),
    )
    return endpoints.groupBy(F.col("end").alias("node")).agg(
        F.min("choice")["node"].alias("component")
    )


def _contract(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    partly_mapped_df = skew_join(edges, mapping, "node", "inner").selectExpr(
        "neighbour AS node", "component AS neighbour"
    )
    return _normalize_edges(
        skew_join(partly_mapped_df, mapping, "node", "inner").selectExpr(
            "component AS node", "neighbour"
        )
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    sorted_endpoints = (
        "least(node, neighbour) AS node",
        "greatest(node, neighbour) AS neighbour",
    )
    return edges.filter("node <> neighbour").selectExpr(*sorted_endpoints).distinct()
