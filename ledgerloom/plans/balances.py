"""Balance history, statement reconciliation and transfer limit checks.

Rows are aggregated by account and day before windowing, so window partition size is bounded by the number of days.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.money import total
from ledgerloom.operators.joins import skew_join
from ledgerloom.operators.union import union_all


def get_latest_balances(raw_accounts: DataFrame) -> DataFrame:
    """Return the latest imported non-null balance per account, breaking ties by highest balance."""
    by_account = raw_accounts.filter("balance IS NOT NULL").groupBy("account_id")
    return by_account.agg(
        F.expr("max(struct(_imported_at, balance)).balance AS balance")
    )


def count_months(first_month: str, last_month: str) -> int:
    """Return the number of months in an inclusive YYYY-MM range."""
    first, last = (
        date.fromisoformat(f"{month}-01") for month in (first_month, last_month)
    )
    return 12 * (last.year - first.year) + last.month - first.month + 1


def compute_monthly_balances(
    raw_accounts: DataFrame, pending: DataFrame, first_month: str, last_month: str
) -> DataFrame:
    """Compute the average, minimum, maximum and closing daily balance per account and month (YYYY-MM).

    The daily balance is the latest imported balance plus the running total of pending amounts. It changes
    only on days with transactions, so each balance is weighted by the number of days it is in effect.
    Accounts without an imported balance are excluded.
    """
    first, last = (
        F.lit(date.fromisoformat(f"{month}-01")) for month in (first_month, last_month)
    )
    if first_month > last_month:
        raise ValueError(f"{first_month} is after {last_month}")
    end_date = F.add_months(last, 1)
    month_starts = F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH")))
    daily_totals = (
        pending.filter(F.to_date("created_date") < end_date)
        .groupBy(
            "account_id", F.greatest(F.to_date("created_date"), first).alias("day")
        )
        .agg(total("amount").alias("moved"))
    )
    # A month's first day has two rows if it has transactions. Both get the same balance, and one has a 0-day weight.
    window = Window.partitionBy("account_id").orderBy("day")
    running_total = F.zeroifnull(F.sum("moved").over(window)).cast("decimal(28,2)")
    balance_intervals = (
        union_all(
            [
                get_latest_balances(raw_accounts).withColumn("day", month_starts),
                daily_totals,
            ]
        )
        .filter("account_id IS NOT NULL")
        .select(
            "account_id",
            "day",
            (F.max("balance").over(window) + running_total).alias("balance"),
            F.datediff(F.coalesce(F.lead("day").over(window), end_date), "day")
            .cast("tinyint")
            .alias("days"),
        )
    )
    return (
        balance_intervals.filter("balance IS NOT NULL")
        .groupBy(
            "account_id", F.left(F.col("day").cast("string"), F.lit(7)).alias("month")
        )
        .agg(
            F.expr("double(sum(balance * days)) / sum(days) AS avg_balance"),
            F.min("balance").alias("min_balance"),
            F.max("balance").alias("max_balance"),
            F.max_by("balance", "day").alias("end_balance"),
        )
    )


def reconcile_statements(
    statements: DataFrame, monthly_balances: DataFrame
) -> DataFrame:
    """Reconcile each statement against its own totals, the previous statement and the imported month-end balance.

    Each gap is 0 if the values match and null if one is missing. Duplicate reference balances resolve to the maximum.
    """
    window = Window.partitionBy("account_id").orderBy("statement_date")
    previous_balances = (
        statements.dropna(subset=["account_id", "statement_date"])
        .groupBy("account_id", "statement_date")
        .agg(F.max("closing_balance").alias("closing"))
        .withColumn("previous_date", F.lag("statement_date").over(window))
        .withColumn("carried", F.lag("closing").over(window))
    )
    end_balances = monthly_balances.groupBy("account_id", "month").agg(
        F.max("end_balance").alias("end_balance")
    )
    with_previous = skew_join(
        statements, previous_balances, ["account_id", "statement_date"]
    )
    with_month = with_previous.withColumn(
        "month", F.expr("left(string(statement_date), 7)")
    )
    return skew_join(with_month, end_balances, ["account_id", "month"]).selectExpr(
        "statement_id",
        "account_id",
        "statement_date",
        "previous_date",
        "closing_balance - (opening_balance + total_credits - total_debits) AS movement_gap",
        "opening_balance - carried AS carry_gap",
        "closing_balance - end_balance AS month_end_gap",
    )


def compute_limit_usage(pending: DataFrame, limits: DataFrame) -> DataFrame:
    """Compare each account's daily debits with its latest effective transfer limit, using the lowest on ties.

    Debits and limits are unioned and the limit is forward-filled, which avoids a range join.
    """
    debits = pending.filter("transaction_type = 'debit'").selectExpr(
        "account_id",
        "date(created_date) AS day",
        "true AS is_debit",
        "abs(amount) AS amount",
    )
    limit_changes = limits.selectExpr(
        "account_id", "effective_date AS day", "daily_transfer"
    )
    new_limit = F.expr(
        "if(lowest IS NOT NULL, struct(day AS effective_date, lowest AS daily_transfer), NULL)"
    )
    return (
        union_all([debits, limit_changes])
        .dropna(subset=["account_id", "day"])
        .groupBy("account_id", "day")
        .agg(
            F.count("is_debit").alias("debit_count"),
            total("amount").alias("debit_total"),
            F.min("daily_transfer").alias("lowest"),
        )
        .withColumn(
            "in_force",
            F.last(new_limit, True).over(
                Window.partitionBy("account_id").orderBy("day")
            ),
        )
        .filter("debit_count > 0")
        .selectExpr(
            "account_id",
            "day AS debit_date",
            "debit_count",
            "debit_total",
            "in_force.*",
            "debit_total > in_force.daily_transfer AS exceeded",
        )
    )
