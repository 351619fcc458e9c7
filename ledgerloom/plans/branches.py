"""Branch and ATM network analytics on staging tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.joins import skew_join


def summarize_performance(
    branches: DataFrame, employees: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Count distinct employees and accounts per branch, ordered by employee count descending.

    Both are aggregated before the join to avoid a many-to-many fan-out between employees and accounts.
    """
    result = branches.select("branch_id", "branch_name", "city").distinct()
    for df, key, alias in (
        (employees, "employee_id", "employee_count"),
        (accounts, "account_id", "account_count"),
    ):
        counts = df.groupBy("branch_id").agg(F.countDistinct(key).alias(alias))
        result = skew_join(result, counts, "branch_id").fillna({alias: 0})
    return result.orderBy(F.desc("employee_count"), "branch_id", "branch_name", "city")


def infer_atm_states(atms: DataFrame, branches: DataFrame) -> DataFrame:
    """Infer each ATM's state from the branches in its city, or null unless there is exactly one distinct state."""
    state_lookup = branches.groupBy("city").agg(
        F.countDistinct("state").alias("candidate_states"),
        F.min("state").alias("state"),
    )
    return skew_join(atms, state_lookup, "city").selectExpr(
        "atm_id",
        "city",
        "if(candidate_states = 1, state, NULL) AS state",
        "zeroifnull(candidate_states) AS candidate_states",
    )
