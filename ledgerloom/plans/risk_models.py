"""Logistic regression models that predict loan defaults and high-risk customers.

Both use the latest imported row per id. Labelled ids that end in 0 or 5 are held out as 'test', the
other labelled ids are 'train', and unlabelled ids are 'score'. Models are fitted on 'train' rows only.
"""

import math
from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.joins import skew_join
from ledgerloom.operators.merge import latest_per_key
from ledgerloom.operators.union import union_all
from ledgerloom.sources.scratch import materialize

_L2_REG_PARAM = 0.003
# Floating-point sums across partitions vary slightly between runs; rounding keeps the weights reproducible.
_WEIGHT_DECIMALS = 5


def score_loan_defaults(
    raw_loans_df: DataFrame, raw_accounts_df: DataFrame, raw_customers_df: DataFrame
) -> DataFrame:
    """Train on paid-off and defaulted loans, then predict default_probability for every loan.

    Loan status and outstanding amount are excluded from the features to avoid target leakage.
    """
    customers_df = latest_per_key(raw_customers_df, "customer_id").select(
        "customer_id", "risk_rating"
    )
    accounts_df = latest_per_key(raw_accounts_df, "account_id").select(
        "account_id", "customer_id", "account_type", "balance"
    )
    loans_df = skew_join(
        latest_per_key(raw_loans_df, "loan_id"),
        skew_join(accounts_df, customers_df, "customer_id"),
        "account_id",
    )
    features = [
        *_numeric_features("least(greatest(interest_rate, 0), 40)", "interest_rate"),
        *_log_amount_features("balance"),
        "log1p(greatest(principal, 0))",
        *_one_hot_features("loan_type", "personal", "mortgage", "auto", "business"),
        *_one_hot_features("account_type", "checking", "savings", "credit", "loan"),
        *_one_hot_features("risk_rating", "low", "medium", "high"),
    ]
    label = "CASE status WHEN 'defaulted' THEN 1 WHEN 'paid_off' THEN 0 END"
    return fit_and_score(loans_df, "loan_id", label, features, "default_probability")


def score_customer_risk(
    raw_customers_df: DataFrame,
    raw_accounts_df: DataFrame,
    raw_loans_df: DataFrame,
    raw_failed_df: DataFrame,
) -> DataFrame:
    """Train on rated customers' balances, loans and declined payments, then score every customer for high risk."""
    loans_df = latest_per_key(raw_loans_df, "loan_id").selectExpr(
        "account_id",
        "int(status = 'defaulted') AS defaults",
        "int(status = 'paid_off') AS payoffs",
        "int(interest_rate > 0) AS priced_loans",
        "least(greatest(interest_rate, 0), 40) AS rates",
        "int(interest_rate > 0 AND loan_type = 'mortgage') AS mortgages",
        "int(interest_rate > 0 AND loan_type = 'auto') AS auto_loans",
    )
    declines_df = (
        raw_failed_df.select("account_id", "transaction_id")
        .distinct()
        .selectExpr("account_id", "1 AS declines")
    )
    events_df = union_all([loans_df, declines_df])
    sum_exprs = [F.sum(column).alias(column) for column in events_df.columns[1:]]
    holdings_df = (
        latest_per_key(raw_accounts_df, "account_id")
        .join(events_df.groupBy("account_id").agg(*sum_exprs), "account_id", "left")
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("accounts"),
            F.expr("avg(if(balance > 0, log1p(balance), NULL)) AS deposit_size"),
            F.expr(
                "avg(if(balance < 0 AND account_type = 'credit', log1p(-balance), NULL)) AS card_debt_size"
            ),
            F.expr(
                "count_if(balance < 0 AND account_type IN ('checking', 'savings')) AS overdrafts"
            ),
            F.expr("count_if(account_type = 'loan') AS loan_accounts"),
            *sum_exprs,
        )
    )
    features = [
        *_numeric_features("log(accounts)"),
        *_numeric_features("deposit_size"),
        *_numeric_features("card_debt_size"),
        *_numeric_features("try_divide(rates, priced_loans)"),
        *(
            f"try_divide({column}, priced_loans)"
            for column in ("mortgages", "auto_loans")
        ),
        *(
            f"log1p(least(zeroifnull({column}), 50))"
            for column in ("declines", "defaults", "payoffs", "overdrafts")
        ),
        "loan_accounts / accounts",
        *_one_hot_features("segment", "premium", "private", "business"),
    ]
    customers_df = latest_per_key(raw_customers_df, "customer_id").join(
        holdings_df, "customer_id", "left"
    )
    label = "CASE WHEN risk_rating = 'high' THEN 1 WHEN risk_rating IN ('low', 'medium') THEN 0 END"
    return fit_and_score(
        customers_df, "customer_id", label, features, "high_risk_probability"
    )


def fit_and_score(
    df: DataFrame, key: str, label: str, features: Sequence[str], output_column: str
) -> DataFrame:
    """Fit a logistic regression and return (key, label, split, output_column) for every row.

    `label` and `features` are SQL expressions. Null features are imputed as 0.
    """
    feature_columns = [f"x{index}" for index in range(len(features))]
    split_sql = f"CASE WHEN ({label}) IS NULL THEN 'score' WHEN right({key}, 1) IN ('0', '5') THEN 'test' ELSE 'train' END"
    feature_exprs = [
        f"zeroifnull(double({feature})) AS {column}"
        for feature, column in zip(features, feature_columns)
    ]
    examples_df = materialize(
        df.selectExpr(
            key, f"{label} AS label", f"{split_sql} AS split", *feature_exprs
        ),
        "examples",
    ).rows
    intercept, weights = _fit(examples_df.filter("split = 'train'"), feature_columns)
    terms = [f"{intercept:.{_WEIGHT_DECIMALS}f}D"]
    terms += [
        f"{weight:.{_WEIGHT_DECIMALS}f}D * {column}"
        for weight, column in zip(weights, feature_columns)
    ]
    return examples_df.selectExpr(
        key,
        "label",
        "split",
        f"1 / (1 + exp(-({' + '.join(terms)}))) AS {output_column}",
    )


def _fit(train_df: DataFrame, feature_columns: list[str]) -> tuple[float, list[float]]:
    """Return the fitted intercept and weights, or the smoothed log-odds and no weights if a class is missing."""
    positives, negatives = train_df.selectExpr(
        "count_if(label = 1)", "count_if(label = 0)"
    ).first()
    if not positives or not negatives:
        return math.log((positives + 1) / (negatives + 1)), []
    # Iteratively reweighted least squares (IRLS) converges in a few passes; gradient methods need dozens.
    regression = GeneralizedLinearRegression(family="binomial", regParam=_L2_REG_PARAM)
    model = regression.fit(
        VectorAssembler(inputCols=feature_columns, outputCol="features").transform(
            train_df
        )
    )
    return model.intercept, list(model.coefficients)


def _one_hot_features(column: str, *categories: str) -> list[str]:
    return [f"lower(trim({column})) = '{category}'" for category in categories]


def _numeric_features(value_sql: str, source_column: str | None = None) -> list[str]:
    """Return a value and its missing-value indicator, so the model learns its own imputation."""
    return [value_sql, f"({source_column or value_sql}) IS NULL"]


def _log_amount_features(column: str) -> list[str]:
    """Return separate log-scaled features and sign indicators for positive and negative amounts."""
    return [
        f"log1p(greatest({column}, 0))",
        f"log1p(greatest(-{column}, 0))",
        f"{column} > 0",
        f"{column} < 0",
    ]
