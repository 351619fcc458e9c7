"""ID generation, display fields and value pools for creating and displaying records."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.entities import Entity
from ledgerloom.functions import text
from ledgerloom.functions.ids import format_id, high_water_mark
from ledgerloom.operators.joins import broadcast_if_small
from ledgerloom.operators.ranking import add_row_numbers
from ledgerloom.operators.union import union_all

ACCOUNT_MASK = "****"
CARD_MASK = "****-****-****-"


def get_high_water_mark(df: DataFrame, entity: Entity) -> DataFrame:
    """Return a single row with `high_water_mark`, the highest numeric ID in `df` or 0 if there is none."""
    return df.agg(
        high_water_mark(entity.key[0], entity.id_format).alias("high_water_mark")
    )


def get_high_water_marks(entity_dfs: Mapping[Entity, DataFrame]) -> DataFrame:
    """Return each entity's high-water mark and next available ID. IDs compare numerically, so BR1000 > BR999."""
    return union_all(
        get_high_water_mark(df, entity).select(
            F.lit(entity.name).alias("entity"),
            "high_water_mark",
            format_id(F.expr("high_water_mark + 1"), entity.id_format).alias("next_id"),
        )
        for entity, df in entity_dfs.items()
    )


def assign_ids(
    new_df: DataFrame,
    existing_df: DataFrame,
    entity: Entity,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Prepend a `new_id` column of consecutive IDs in `order_by` order, starting after the highest in `existing_df`."""
    id_number = get_high_water_mark(existing_df, entity).scalar() + F.col("_number")
    numbered = add_row_numbers(new_df, "_number", order_by).withColumn(
        "_number", id_number
    )
    return numbered.select(
        format_id(F.col("_number"), entity.id_format).alias("new_id"), *new_df.columns
    )


def build_display_fields(
    employees: DataFrame,
    branches: DataFrame,
    accounts: DataFrame,
    cards: DataFrame,
    email_domain: str,
) -> DataFrame:
    """Build employee names and emails, branch labels and masked numbers as (kind, record_id, display) rows."""

    def unpivot_fields(df: DataFrame, key: str, **fields: Column) -> DataFrame:
        wide_df = df.select(
            F.col(key).alias("record_id"),
            *(expr.alias(kind) for kind, expr in fields.items())
        )
        return wide_df.unpivot("record_id", list(fields), "kind", "display").select(
            "kind", "record_id", "display"
        )

    return union_all(
        [
            unpivot_fields(
                employees,
                "employee_id",
                employee_name=text.normalize_name("name"),
                employee_email=text.build_email_address("name", email_domain),
            ),
            unpivot_fields(
                branches,
                "branch_id",
                branch_label=text.branch_label("city", "branch_id"),
            ),
            unpivot_fields(
                accounts,
                "account_id",
                account_mask=text.mask_number("account_number", ACCOUNT_MASK),
            ),
            unpivot_fields(
                cards, "card_id", card_mask=text.mask_number("card_number", CARD_MASK)
            ),
        ]
    )


def build_value_pools(
    customers: DataFrame, accounts: DataFrame, branches: DataFrame
) -> DataFrame:
    """Build pools of distinct names, active account IDs and branch IDs, each sorted and numbered from 1."""
    names = customers.select(text.strip_whitespace("name").alias("pool_value")).filter(
        "length(pool_value) >= 2"
    )
    pool_dfs = [
        names.selectExpr("'name' AS pool", "pool_value"),
        accounts.filter("status = 'active'").selectExpr(
            "'active_account' AS pool", "account_id AS pool_value"
        ),
        branches.selectExpr("'branch' AS pool", "branch_id AS pool_value"),
    ]
    pools = union_all(df.dropna().distinct() for df in pool_dfs)
    numbered = add_row_numbers(pools, "number", ["pool", "pool_value"])
    offsets = numbered.groupBy("pool").agg(F.min("number").alias("start"))
    return numbered.join(broadcast_if_small(offsets, len(pool_dfs)), "pool").selectExpr(
        "pool", "pool_value", "number - start + 1 AS position"
    )
