"""A bucketed key index for insert-only tables, so joins don't have to shuffle the existing keys.

    stgLoans/keys-<hash of the key schema>/<last indexed version>-<number of buckets>/part-*.parquet

The index is updated lazily and incrementally on lookup. Each key is therefore shuffled only once, and a table that
only receives small loads never builds an index.
"""

import uuid
import zlib
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.casts import quoted, text_literal
from ledgerloom.session import get_shuffle_partitions
from ledgerloom.sources.table import INDEX_PREFIX, Table, new_pending_name


def find_existing_keys(
    table: Table, lookup_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return the `lookup_df` keys that exist in the table, using a null-safe join that shuffles only those keys."""

    def select_keys(df: DataFrame) -> DataFrame:
        return df.select(F.struct(*map(quoted, key_columns)).alias("key")).distinct()

    spark = table.spark
    schema = select_keys(table.read()).schema.toNullable().toDDL()
    index_folder = table.folder.subfolder(
        f"{INDEX_PREFIX}{zlib.crc32(schema.encode()):08x}"
    )
    latest = index_folder.last_match("[0-9]*")
    indexed_version, n_buckets = (
        map(int, latest.split("-")) if latest else (0, get_shuffle_partitions(spark))
    )
    if new_batches := [
        batch for batch in table.batches if batch.version > indexed_version
    ]:
        pending_dir = new_pending_name()
        writer = (
            select_keys(table.read(new_batches))
            .repartition(n_buckets, "key")
            .write.bucketBy(n_buckets, "key")
        )
        with _temporary_catalog_name(spark) as name:
            writer.saveAsTable(name, "parquet", path=index_folder.child(pending_dir))
        index_folder.move(
            pending_dir, index_folder.child(f"{table.version:08d}-{n_buckets}")
        )
    with _temporary_catalog_name(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({schema}) USING parquet OPTIONS (recursiveFileLookup true) "
            f"CLUSTERED BY (key) INTO {n_buckets} BUCKETS LOCATION {text_literal(index_folder.path)}"
        )
        return (
            spark.table(name)
            .join(
                select_keys(lookup_df).repartition(n_buckets, "key"), "key", "left_semi"
            )
            .select("key.*")
        )


@contextmanager
def _temporary_catalog_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark only supports bucketing through its catalog. The table is external, so dropping it keeps the files.
    """
    name = f"ledgerloom_keys_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
