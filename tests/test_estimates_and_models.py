"""Validate sketches against exact results, clusters against a brute-force reference, and models on held-out rows."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import datetime
from statistics import fmean

import pytest

from ledgerloom.entities import (
    ACCOUNTS,
    CORE_ENTITIES,
    CUSTOMERS,
    LOANS,
    PENDING_TRANSACTIONS,
)
from ledgerloom.queries import analytics, quality
from ledgerloom.queries.analytics import customer_risk_model, loan_default_model
from ledgerloom.queries.common import open_tables
from tests.helpers import find_connected_components, collect_sorted_rows
from tests.sample_data import write_extracts


@pytest.fixture(params=["large", "awkward", "empty"])
def folder(request, extracts, test_data):
    return extracts.get(request.param, str(test_data / "sf0.1"))


def test_distinct_key_estimates_are_within_five_percent(spark, folder):
    estimates = {
        row[:2]: row[2:]
        for row in quality.approx_distinct_keys(spark, folder).collect()
    }
    for entity in CORE_ENTITIES:
        keys_by_day, cumulative_keys = defaultdict(list), set()
        for key, imported_at in (
            open_tables(spark, folder)
            .raw(entity)
            .select(*entity.key, "_imported_at")
            .collect()
        ):
            keys_by_day[imported_at.date()].append(key)
        for day, keys in sorted(keys_by_day.items()):
            cumulative_keys.update(keys)
            expected_counts = [
                pytest.approx(len(key_set - {None}), rel=0.05, abs=2)
                for key_set in (set(keys), cumulative_keys)
            ]
            assert estimates.pop((entity.raw_table, day)) == (
                len(keys),
                *expected_counts,
            )
    assert not estimates


def test_balance_quantiles_are_within_rank_error_bound(spark, folder):
    balances_by_group = defaultdict(list)
    accounts_df = open_tables(spark, folder).staged(ACCOUNTS).dropna(subset=["balance"])
    for account_type, currency, balance in collect_sorted_rows(
        accounts_df, "account_type", "currency", "balance"
    ):
        balances_by_group[account_type, currency].append(float(balance))
    quantiles = analytics.approx_balance_quantiles(spark, folder).collect()
    assert {row[:3] for row in quantiles} == {
        (*group, pct) for group in balances_by_group for pct in (5, 25, 50, 75, 95, 99)
    }
    for account_type, currency, percentile, group_size, balance in quantiles:
        balances = balances_by_group[account_type, currency]
        min_rank = bisect_left(balances, balance) + 1
        max_rank = bisect_right(balances, balance)
        tolerance = group_size / 1000 + 1
        assert group_size == len(balances) and min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= group_size * percentile / 100
            <= max_rank + tolerance
        )


def test_busy_accounts_include_all_heavy_hitters_and_exclude_low_frequency_accounts(
    spark, folder
):
    pending_rows = (
        open_tables(spark, folder)
        .raw(PENDING_TRANSACTIONS)
        .selectExpr("date(_imported_at)", "account_id")
        .dropna()
        .collect()
    )
    exact_counts = Counter(map(tuple, pending_rows))
    daily_totals = Counter(day for day, _ in pending_rows)
    heavy_hitters = analytics.approx_busy_accounts(spark, folder).collect()
    assert {row[:2] for row in heavy_hitters} >= {
        key
        for key, count in exact_counts.items()
        if count >= 0.002 * daily_totals[key[0]]
    }
    for day, account_id, total, estimate in heavy_hitters:
        assert total == daily_totals[day]
        assert (
            abs(estimate - exact_counts[day, account_id])
            <= 0.001 * total
            <= exact_counts[day, account_id]
        )


def test_duplicate_clusters_match_connected_components(spark, folder):
    edges = []
    for customer in (
        open_tables(spark, folder)
        .raw(CUSTOMERS)
        .dropna(subset=["customer_id"])
        .collect()
    ):
        email = (customer.email or "").strip(" ").encode().lower()
        phone = "".join(char for char in customer.phone or "" if char in "0123456789")
        contacts = [
            (contact_type, value)
            for contact_type, value in (("email", email), ("phone", phone))
            if value
        ]
        edges += [
            (customer.customer_id, neighbor)
            for neighbor in (customer.customer_id, *contacts)
        ]
    clusters = [
        [node for node in component if isinstance(node, str)]
        for component in find_connected_components(edges)
    ]
    expected = sorted(
        (member, min(members), len(members))
        for members in clusters
        for member in members
    )
    assert (
        collect_sorted_rows(quality.customer_duplicate_clusters(spark, folder))
        == expected
    )


@pytest.mark.parametrize(
    ("model", "least_auc"), [(loan_default_model, 0.68), (customer_risk_model, 0.7)]
)
def test_models_meet_held_out_auc_and_are_calibrated_and_deterministic(
    spark, test_data, model, least_auc
):
    scores = collect_sorted_rows(model(spark, str(test_data / "sf0.1")))
    held_out = [
        (label, probability)
        for _, label, split, probability in scores
        if split == "test"
    ]
    negative_scores = sorted(
        probability for label, probability in held_out if not label
    )
    ranks = [
        (bisect_left(negative_scores, p) + bisect_right(negative_scores, p)) / 2
        for label, p in held_out
        if label
    ]
    assert len(held_out) >= 500
    assert fmean(ranks) / len(negative_scores) >= least_auc
    assert fmean(
        probability - label for label, probability in held_out
    ) == pytest.approx(0, abs=0.05)
    assert collect_sorted_rows(model(spark, str(test_data / "sf0.1"))) == scores


@pytest.mark.parametrize("data", ["awkward", "empty"])
@pytest.mark.parametrize(
    ("model", "entity"), [(loan_default_model, LOANS), (customer_risk_model, CUSTOMERS)]
)
def test_models_score_every_id_despite_missing_data(
    spark, extracts, data, model, entity
):
    scores = collect_sorted_rows(model(spark, extracts[data]))
    ids_df = (
        open_tables(spark, extracts[data])
        .raw(entity)
        .select(*entity.key)
        .dropna()
        .distinct()
    )
    assert [row[:1] for row in scores] == collect_sorted_rows(ids_df)
    assert all(0 <= row[3] <= 1 for row in scores)


@pytest.mark.parametrize("second_status", ["defaulted", "paid_off"])
def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path, second_status):
    def score_loans(held_out_status):
        loans = [
            {"loan_id": "L1", "status": "active"},
            {
                "loan_id": "L1",
                "status": "defaulted",
                "interest_rate": 14,
                "_imported_at": datetime(2026, 3, 9),
            },
            {"loan_id": "L2", "status": second_status, "interest_rate": 4},
            {"loan_id": "L3", "status": "Defaulted"},
            {"loan_id": "L5", "status": held_out_status, "interest_rate": 9},
        ]
        return collect_sorted_rows(
            loan_default_model(spark, write_extracts(tmp_path, {LOANS: loans}))
        )

    baseline_scores = score_loans("paid_off")
    flipped_label_scores = score_loans("defaulted")
    assert [row[:3] for row in baseline_scores] == [
        ("L1", 1, "train"),
        ("L2", second_status == "defaulted", "train"),
        ("L3", None, "score"),
        ("L5", 0, "test"),
    ]
    assert [row[3] for row in baseline_scores] == [
        row[3] for row in flipped_label_scores
    ]
