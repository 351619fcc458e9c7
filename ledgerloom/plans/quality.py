"""Data-quality checks over raw and staged rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.entities import FOREIGN_KEYS, TEXT, Entity, business_columns
from ledgerloom.functions.text import ascii_lower, digits_only
from ledgerloom.operators.components import connected_components
from ledgerloom.operators.joins import skew_join
from ledgerloom.operators.merge import has_null_key
from ledgerloom.operators.union import union_all
from ledgerloom.session import create_local_df
from ledgerloom.sources.tables import Tables


def find_duplicates(
    df: DataFrame, columns: Sequence[str], count_column: str
) -> DataFrame:
    """Return the values of `columns` that occur more than once, with their row count in `count_column`."""
    return (
        df.groupBy(*columns)
        .agg(F.count("*").alias(count_column))
        .filter(F.col(count_column) > 1)
    )


def reconcile_counts(tables: Tables, entities: Sequence[Entity]) -> DataFrame:
    """Compare raw and staged row counts per entity. The difference can be negative if staging was enriched."""

    def count_rows(entity: Entity, table_name: str, count_column: str) -> DataFrame:
        return tables.read(table_name).agg(
            F.lit(entity.name).alias("table_name"), F.count("*").alias(count_column)
        )

    raw_count_dfs = [
        count_rows(entity, entity.raw_table, "raw_count") for entity in entities
    ]
    staged_count_dfs = [
        count_rows(entity, entity.staging_table, "stg_count") for entity in entities
    ]
    return (
        union_all(raw_count_dfs + staged_count_dfs)
        .groupBy("table_name")
        .agg(
            F.sum("raw_count").alias("raw_count"), F.sum("stg_count").alias("stg_count")
        )
        .withColumn("duplicates_removed", F.expr("raw_count - stg_count"))
    )


def summarize_key_conflicts(tables: Tables, entities: Sequence[Entity]) -> DataFrame:
    """Summarize duplicate and null keys for each non-empty staging table.

    A key is duplicated when several versions of it arrive in one run, and the merge never matches
    rows with a null key. Both inflate counts and join results.
    """
    keys_df = union_all(
        tables.staged(entity).select(
            F.lit(entity.staging_table).alias("table_name"),
            F.when(
                ~has_null_key(entity.key),
                F.array(*(F.col(column).cast(TEXT) for column in entity.key)),
            ).alias("key"),
        )
        for entity in entities
    )
    return (
        keys_df.groupBy("table_name", "key")
        .agg(F.count("*").alias("rows"), F.count("key").alias("versions"))
        .groupBy("table_name")
        .agg(
            F.expr("sum(rows) AS staged_rows"),
            F.expr("sum(rows - versions) AS null_key_rows"),
            F.expr("count(key) AS distinct_keys"),
            F.expr("count_if(versions > 1) AS repeated_keys"),
            F.expr("max(versions) AS most_versions"),
        )
    )


def count_orphan_references(
    tables: Tables, foreign_keys: Sequence[tuple[Entity, Entity]] = FOREIGN_KEYS
) -> DataFrame:
    """Count the staged child rows with a null or orphaned foreign key for each (child, parent) pair.

    All foreign keys are pre-aggregated by value and then checked in a single join.
    """
    fk_columns = ["child_table", "column_name", "parent_table"]
    fk_labels = [
        (child.staging_table, parent.key[0], parent.staging_table)
        for child, parent in foreign_keys
    ]
    child_keys_df = union_all(
        tables.staged_or_empty(child).selectExpr(
            *(f"'{label}' AS {column}" for label, column in zip(labels, fk_columns)),
            f"{parent.key[0]} AS id",
        )
        for (child, parent), labels in zip(foreign_keys, fk_labels)
    )
    parent_keys_df = union_all(
        tables.staged_or_empty(parent)
        .select(parent.key[0])
        .distinct()
        .selectExpr(
            f"'{parent.staging_table}' AS parent_table",
            f"{parent.key[0]} AS id",
            "true AS found",
        )
        for parent in dict.fromkeys(parent for _, parent in foreign_keys)
    )
    orphan_counts_df = (
        skew_join(
            child_keys_df.groupBy(*fk_columns, "id").count(),
            parent_keys_df,
            ["parent_table", "id"],
        )
        .groupBy(*fk_columns)
        .agg(
            F.expr("sum(count) AS child_rows"),
            F.expr("sum(if(id IS NULL, count, 0)) AS null_rows"),
            F.expr(
                "sum(if(id IS NOT NULL AND found IS NULL, count, 0)) AS orphan_rows"
            ),
            F.expr("count_if(id IS NOT NULL AND found IS NULL) AS orphan_ids"),
        )
    )
    all_fks_df = create_local_df(
        tables.spark,
        fk_labels,
        "child_table string, column_name string, parent_table string",
    )
    return all_fks_df.join(orphan_counts_df, fk_columns, "left").fillna(0)


def find_ignored_updates(raw_df: DataFrame, key: str) -> DataFrame:
    """Return versions that daily insert-only staging skips: those first seen after their key's first import date."""
    columns = business_columns(raw_df.columns)
    valid_df = raw_df.dropna(subset=[key])
    first_day = F.to_date(F.min("_imported_at"))
    versions_df = valid_df.groupBy(*columns).agg(
        first_day.alias("first_seen_on"), F.count("*").alias("deliveries")
    )
    keys_df = valid_df.groupBy(key).agg(
        first_day.alias("key_staged_on"),
        F.to_date(F.max("_imported_at")).alias("last_day"),
    )
    return (
        skew_join(versions_df, keys_df.filter("last_day > key_staged_on"), key, "inner")
        .filter("first_seen_on > key_staged_on")
        .select(*columns, "key_staged_on", "first_seen_on", "deliveries")
    )


def cluster_duplicate_customers(raw_customers_df: DataFrame) -> DataFrame:
    """Cluster customers transitively linked by email or phone, using the minimum customer id as the cluster id.

    Emails are trimmed and ASCII-lowercased; phones are reduced to digits. Each customer is linked only to
    the minimum id sharing a value, so a placeholder shared by millions adds just one edge per customer.
    """
    valid_df = raw_customers_df.dropna(subset=["customer_id"])
    contacts_df = (
        valid_df.select(
            "customer_id",
            ascii_lower(F.trim("email")).alias("email"),
            digits_only("phone").alias("phone"),
        )
        .unpivot("customer_id", ["email", "phone"], "channel", "contact")
        .filter("contact <> ''")
    )
    shared_contacts_df = (
        contacts_df.groupBy("channel", "contact")
        .agg(
            F.min("customer_id").alias("neighbour"),
            F.max("customer_id").alias("last_holder"),
        )
        .filter("neighbour < last_holder")
    )
    edges_df = skew_join(
        contacts_df, shared_contacts_df, ["channel", "contact"], "inner"
    ).selectExpr("customer_id AS node", "neighbour")
    members_df = connected_components(edges_df).withColumnRenamed("node", "customer_id")
    clusters_df = members_df.groupBy("component").agg(
        F.min("customer_id").alias("least_id"), F.count("*").alias("size")
    )
    return (
        valid_df.select("customer_id")
        .distinct()
        .join(
            skew_join(members_df, clusters_df, "component", "inner"),
            "customer_id",
            "left",
        )
        .selectExpr(
            "customer_id",
            "coalesce(least_id, customer_id) AS cluster_id",
            "coalesce(size, 1) AS cluster_size",
        )
    )
