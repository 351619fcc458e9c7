"""Exact top-k search by integer inner product, over an impact-ordered index split into shards of bounded size.

Each (shard, query block) pair is processed in one task, which returns only its top k rows per query.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.arrays import to_list_array, lengths_to_offsets, flatten_lists
from ledgerloom.llm.frames import column, prepare_workers
from ledgerloom.llm.impact_index import ImpactIndex
from ledgerloom.sources.scratch import materialize

SHARD_ROWS = 8192
QUERIES_PER_BLOCK = 4096

_INDEX_SCHEMA = ", ".join(
    ["shard long", *(f"`{name}` array<bigint>" for name in ImpactIndex._fields)]
)
_HITS_SCHEMA = pa.schema(dict.fromkeys(("query_id", "vec_id", "score"), pa.int64()))


def quantize(
    df: DataFrame,
    scale: float = 64,
    vector_col: str = "embedding",
    id_col: str = "vec_id",
) -> DataFrame:
    """Return (vec_id, vector) with each component x quantized to floor(scale * x). Other columns are ignored.

    Rows with a null id, a null vector, or a null or non-finite component are dropped.
    """
    doubles = column(vector_col).cast("array<double>")
    is_valid = column(id_col).isNotNull() & F.forall(
        doubles, lambda x: F.abs(x) < math.inf
    )
    quantized = F.transform(doubles, lambda x: F.floor(x * scale))
    return df.filter(is_valid).select(
        column(id_col).cast("long").alias("vec_id"), quantized.alias("vector")
    )


def build_index(vectors: DataFrame, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Materialize an index with one row per shard of about `shard_rows` quantized vectors, hash-partitioned by id.

    Rows are deduplicated by id, keeping the greatest vector. Empty input gives an empty index.
    """
    prepare_workers(vectors.sparkSession)

    def build_shard(shard_vectors: pa.Table) -> pa.Table:
        index = ImpactIndex.build(*_as_matrix(shard_vectors))._asdict()
        index_columns = {
            name: to_list_array(values, lengths_to_offsets([len(values)]))
            for name, values in index.items()
        }
        return pa.table({"shard": shard_vectors["shard"][:1], **index_columns})

    sharded_df, _ = _assign_groups(vectors, "shard", shard_rows)
    return materialize(
        sharded_df.groupBy("shard").applyInArrow(build_shard, _INDEX_SCHEMA), "index"
    ).rows


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    exclude_self: bool = True,
    block_queries: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for up to `k` highest inner products per quantized query.

    The result is exact. Ranks start at 1, and ties go to the smaller vec_id. Shorter vectors, including empty ones,
    are zero-padded. Queries are deduplicated by id, keeping the greatest vector. The result is empty if there are no
    queries or indexed rows. Vectors large enough that a score might overflow raise an error.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    prepare_workers(index.sparkSession)

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            (
                _search_shard(shard, block, k, exclude_self)
                if len(shard) and len(block)
                else []
            ),
            _HITS_SCHEMA,
        )

    blocks, n_blocks = _assign_groups(queries, "block", block_queries)
    n_shards = 1 + (index.agg(F.max("shard")).first()[0] or 0)
    grouped_index = index.withColumn("block", _explode_group_ids(n_blocks)).groupBy(
        "shard", "block"
    )
    grouped_queries = blocks.withColumn("shard", _explode_group_ids(n_shards)).groupBy(
        "shard", "block"
    )
    hits = grouped_index.cogroup(grouped_queries).applyInArrow(
        search_shard, "query_id long, vec_id long, score long"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _assign_groups(
    vectors: DataFrame, group_col: str, group_size: int
) -> tuple[DataFrame, int]:
    """Deduplicate by id and hash into groups of about `group_size` rows. Return the rows and the group count."""
    n_groups = max(1, math.ceil(vectors.count() / group_size))
    deduplicated_df = vectors.groupBy("vec_id").agg(F.max("vector").alias("vector"))
    return (
        deduplicated_df.withColumn(group_col, F.pmod(F.xxhash64("vec_id"), n_groups)),
        n_groups,
    )


def _explode_group_ids(n_groups: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_groups - 1)))


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int, exclude_self: bool
) -> Iterator[pa.RecordBatch]:
    index = ImpactIndex(
        *(flatten_lists(shard[name])[0] for name in ImpactIndex._fields)
    )
    query_ids, queries = _as_matrix(block)
    for hits in index.search(query_ids if exclude_self else None, queries, k):
        yield pa.record_batch(
            [query_ids[hits.queries], index.ids[hits.rows], hits.scores],
            schema=_HITS_SCHEMA,
        )


def _as_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    values, offsets = flatten_lists(table["vector"])
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), max(lengths.max(), 1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return table["vec_id"].to_numpy(), matrix
