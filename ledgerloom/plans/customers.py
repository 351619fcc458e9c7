"""Customer analytics on staging tables.

Staging may contain multiple versions of a key. Results count every combination of versions, as a
plain join would, without materializing the fan-out: each side is pre-aggregated by key and the sums
are multiplied by the version count. This reduces skewed customer and account keys before the
shuffle.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.money import rounded_mean, rounded_ratio, total
from ledgerloom.operators.joins import join_children, skew_join
from ledgerloom.operators.union import union_all

RISK_ORDER = ("high", "medium", "low")


def compute_segment_share(customers: DataFrame) -> DataFrame:
    """Compute each segment's customer count and percentage of the total, largest segment first."""
    segment_counts = customers.groupBy("segment").agg(
        F.count("*").alias("customer_count")
    )
    total_customers = segment_counts.agg(F.sum("customer_count")).scalar()
    percentage = rounded_ratio(F.col("customer_count") * 100, F.col("everyone"))
    return (
        segment_counts.withColumn("everyone", total_customers)
        .select("segment", "customer_count", percentage.alias("percentage"))
        .orderBy(F.desc("customer_count"), "segment")
    )


def get_top_by_balance(
    customers: DataFrame, accounts: DataFrame, limit: int
) -> DataFrame:
    """Return the top `limit` account holders by total balance."""
    columns = ["customer_id", "name", "segment", "account_count", "total_balance"]
    account_holders = _with_balances(customers, accounts, ["name", "segment"], "inner")
    return (
        account_holders.select(*columns)
        .orderBy(F.desc("total_balance"), *columns)
        .limit(limit)
    )


def filter_above_average_balance(
    customers: DataFrame, accounts: DataFrame, limit: int
) -> DataFrame:
    """Return the top `limit` customer rows whose total balance exceeds the average per-account balance."""
    customer_balances = accounts.groupBy("customer_id").agg(
        F.sum("balance").alias("total_balance"), F.count("balance").alias("balances")
    )
    grand_totals = customer_balances.selectExpr(
        "struct(sum(total_balance) AS total, sum(balances) AS size)"
    ).scalar()
    above_average = customer_balances.withColumn("book", grand_totals).filter(
        "total_balance * book.size > book.total"
    )
    columns = ["customer_id", "name", "segment", "total_balance"]
    return (
        skew_join(customers, above_average, "customer_id", "inner")
        .select(*columns)
        .orderBy(F.desc("total_balance"), *columns)
        .limit(limit)
    )


def get_top_per_segment(
    customers: DataFrame, accounts: DataFrame, max_rank: int
) -> DataFrame:
    """Return each segment's top customers by total balance, up to `max_rank` and including ties.

    Filtering immediately after rank() lets Spark apply the rank limit within each partition before
    shuffling by segment.
    """
    window = Window.partitionBy("segment").orderBy(F.desc("total_balance"))
    return (
        _with_balances(customers, accounts, ["name", "segment"], "left")
        .select(
            "customer_id",
            "name",
            "segment",
            F.zeroifnull("total_balance").alias("total_balance"),
        )
        .withColumn("rank_in_segment", F.rank().over(window))
        .filter(F.col("rank_in_segment") <= max_rank)
        .orderBy("segment", "rank_in_segment", "customer_id", "name")
    )


def summarize_segment_balances(customers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute customer count, average balance (0 for customers without accounts) and account count per segment."""
    return (
        _with_balances(customers, accounts, ["name", "segment", "risk_rating"], "left")
        .groupBy("segment")
        .agg(
            F.count("*").alias("customer_count"),
            rounded_mean(F.zeroifnull("total_balance")).alias("avg_balance"),
            total("account_count").alias("total_accounts"),
        )
        .orderBy(F.desc("avg_balance"), "segment")
    )


def get_segment_holdings(
    customers: DataFrame, accounts: DataFrame, loans: DataFrame, segment: str
) -> DataFrame:
    """Join the customer rows in `segment` to their accounts and those accounts' loans."""
    cohort = customers.filter(F.col("segment") == segment).select(
        "customer_id", "name", "segment"
    )
    joined = join_children(
        cohort,
        accounts.select("customer_id", "account_id", "account_type", "balance"),
        "customer_id",
    )
    loan_details = loans.select("account_id", "loan_type", "principal", "outstanding")
    return join_children(joined, loan_details, "account_id", accounts).drop(
        "account_id"
    )


def compute_lifetime_value(
    customers: DataFrame, accounts: DataFrame, loans: DataFrame
) -> DataFrame:
    """Compute average deposits, loan principal and product count per customer, by segment.

    Only accounts with a positive balance and their loans are included. An account's balance is
    counted once per loan, or once if it has no loans.
    """
    loan_agg = loans.groupBy("account_id").agg(
        F.count("*").alias("loan_rows"), F.sum("principal").alias("principal")
    )
    positive_balances = (
        accounts.filter("balance > 0")
        .groupBy("customer_id", "account_id")
        .agg(F.count("*").alias("account_rows"), F.sum("balance").alias("balance"))
    )
    customer_totals = (
        positive_balances.join(loan_agg, "account_id", "left")
        .groupBy("customer_id")
        .agg(
            F.expr("sum(balance * coalesce(loan_rows, 1)) AS deposits"),
            F.expr("sum(principal * account_rows) AS loans"),
            F.count("account_id").alias("products"),
        )
    )
    return (
        _count_versions(customers, ["name", "segment", "created_date"])
        .join(customer_totals, "customer_id", "left")
        .groupBy("segment")
        .agg(
            F.count("*").alias("customers"),
            rounded_mean(F.expr("zeroifnull(deposits * versions)")).alias(
                "avg_deposits"
            ),
            rounded_mean(F.expr("zeroifnull(loans * versions)")).alias("avg_loans"),
            rounded_mean(F.zeroifnull("products"), places=1).alias("avg_products"),
        )
        .orderBy(F.desc("avg_deposits"), "segment")
    )


def risk_exposure(
    customers: DataFrame, accounts: DataFrame, loans: DataFrame
) -> DataFrame:
    """Aggregate customers, loans, principal and unweighted average rate by risk rating, highest risk first."""
    # Avoid filtering or pruning `ratings` so that Spark computes it once and reuses it in both branches.
    ratings = _count_versions(customers, ["risk_rating"])
    customer_flags = ratings.selectExpr(
        "risk_rating", "versions > 0 AND customer_id IS NOT NULL AS is_customer"
    )
    weights = (
        skew_join(accounts, ratings, "customer_id", "inner", match_nulls=True)
        .groupBy("account_id", "risk_rating")
        .agg(F.expr("sum(if(customer_id IS NULL, 0, versions)) AS weight"))
        .filter("weight > 0")
    )
    avg_rate = rounded_ratio(
        F.expr("sum(interest_rate * weight)"),
        F.expr("sum(nvl2(interest_rate, weight, 0))"),
    )
    risk_rank = F.nullifzero(
        F.array_position(F.lit(list(RISK_ORDER)), F.col("risk_rating"))
    )
    return (
        union_all([customer_flags, skew_join(loans, weights, "account_id", "inner")])
        .groupBy("risk_rating")
        .agg(
            F.count_if("is_customer").alias("customer_count"),
            F.countDistinct("loan_id").alias("loan_count"),
            F.expr("sum(principal * weight) AS total_exposure"),
            avg_rate.alias("avg_rate"),
        )
        .orderBy(risk_rank.asc_nulls_last(), "risk_rating")
    )


def summarize_holdings(
    customers: DataFrame,
    accounts: DataFrame,
    loans: DataFrame,
    cards: DataFrame,
    investments: DataFrame,
    pending: DataFrame,
    failed: DataFrame,
) -> DataFrame:
    """Aggregate holdings and activity to one row per customer ID. Versions do not cause join fan-out here."""
    activity = union_all(
        [
            loans.selectExpr(
                "account_id", "1L AS loan_count", "outstanding AS loan_outstanding"
            ),
            cards.selectExpr("account_id", "1L AS card_count", "credit_limit"),
            investments.selectExpr("account_id", "current_value AS investment_value"),
            pending.selectExpr(
                "account_id", "1L AS pending_count", "amount AS pending_amount"
            ),
            failed.selectExpr("account_id", "1L AS failed_count"),
        ]
    )
    metric_columns = activity.columns[1:]
    account_totals = activity.groupBy("account_id").agg(
        *(F.sum(name).alias(name) for name in metric_columns)
    )
    account_balances = accounts.groupBy("customer_id", "account_id").agg(
        F.sum("balance").alias("total_balance")
    )
    customer_totals = (
        skew_join(account_balances, account_totals, "account_id")
        .groupBy("customer_id")
        .agg(
            F.count("account_id").alias("account_count"),
            *(F.sum(name).alias(name) for name in ["total_balance", *metric_columns]),
        )
    )
    customer_ids = customers.select("customer_id").dropna().distinct()
    zero_filled = [
        F.zeroifnull(name).alias(name) for name in customer_totals.columns[1:]
    ]
    return customer_ids.join(customer_totals, "customer_id", "left").select(
        "customer_id", *zero_filled
    )


def _count_versions(customers: DataFrame, attributes: list[str]) -> DataFrame:
    return customers.groupBy("customer_id", *attributes).agg(
        F.count("*").alias("versions")
    )


def _with_balances(
    customers: DataFrame, accounts: DataFrame, attributes: list[str], how: str
) -> DataFrame:
    """Return account_count and total_balance per customer ID and `attributes`, multiplied by the version count."""
    customer_balances = accounts.groupBy("customer_id").agg(
        F.count("account_id").alias("accounts"), F.sum("balance").alias("balance")
    )
    return (
        _count_versions(customers, attributes)
        .join(customer_balances, "customer_id", how)
        .selectExpr(
            "customer_id",
            *attributes,
            "accounts * versions AS account_count",
            "balance * versions AS total_balance",
        )
    )
