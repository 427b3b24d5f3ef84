"""Tests for reports on logged scores and features against hand-calculated results."""

import math
from datetime import datetime
from decimal import Decimal

from pytest import approx

from lapsewatch.schemas import SESSION_COUNTERS
from tests.support import rows

# Customers 1 and 3 churned, 2 and 4 were retained, and 5 has no label.
SHOP = {
    "customer_accounts": rows(
        "customer_id churn_label gender",
        (1, 2, "F"),
        (2, 1, "F"),
        (3, 2, None),
        (4, 1, None),
        (5, None, "M"),
    ),
    "past_scores": rows(
        "run_name customer_id prediction probability",
        ("a", 1, 1, 1.0),
        ("a", 2, 1, 0.3),
        ("a", 3, 0, 0.3),
        ("a", 4, 0, 0.1),
        ("a", 5, 1, 0.9),
        ("b", 1, 0, 1.5),
        ("b", 1, 1, None),
        ("b", 2, 0, None),
        ("b", 3, 1, None),
    ),
}


def test_roc_auc_gives_half_credit_for_ties(worked):
    assert worked("ranking_quality", "*", **SHOP) == [
        ("a", 2, 2, 3.5 / 4, approx(5 / 6), 0.5)
    ]


def test_probability_equal_to_threshold_is_predicted_negative(worked):
    sweep = worked("threshold_sweep", "threshold_pct tp fp f1 is_best", **SHOP)
    assert [sweep[n] for n in (9, 10, 29, 30)] == [
        (9, 2, 2, 2 / 3, False),
        (10, 2, 1, 0.8, True),
        (29, 2, 1, 0.8, False),
        (30, 1, 0, 2 / 3, False),
    ]


def test_lift_deciles_break_ties_by_customer_id(worked):
    assert worked("lift_deciles", "decile leavers lift cumulative_capture", **SHOP) == [
        (1, 1, 2, 0.5),
        (3, 0, 0, 0.5),
        (6, 1, 2, 1),
        (8, 0, 0, 1),
    ]


def test_calibration_assigns_boundary_probability_to_upper_bin(worked):
    columns = "bin n observed_rate brier run_calibration_error"
    assert worked("score_calibration", columns, **SHOP) == [
        approx((1, 1, 0, 0.01, 0.125)),
        approx((3, 2, 0.5, 0.29, 0.125)),
        approx((9, 1, 1, 0, 0.125)),
    ]


def test_run_agreement_uses_max_prediction_for_shared_customers(worked):
    assert worked("run_agreement", "*", **SHOP) == [("a", "b", 3, 1, 0, 2, 0, 1 / 3, 2)]


def test_segment_metrics_include_null_segment(worked):
    result = worked("segment_metrics", "*", **SHOP)
    assert [row[2:] for row in result if row[:2] == ("a", "gender")] == [
        ("F", 2, 1, 2, 0.5, 0.5, 1, 0.5),
        (None, 2, 1, 0, 0.5, 0, 0, 0.5),
    ]


def test_shortlist_weights_by_prior_year_spend_and_breaks_ties_by_customer_id(worked):
    scores = [(1, 0.25), (1, 7.0), (2, 0.1), (2, 0.5), (3, 1.0), (4, 0.9), (5, 0.75)]
    spend = [(1, 2016, 40), (2, 2016, 20), (3, 2015, 99), (4, 2016, -5), (5, 2016, 16)]
    assert worked(
        "retention_shortlist",
        "list_rank customer_id spend_at_risk",
        customer_accounts=SHOP["customer_accounts"],
        past_scores=rows(
            "run_name customer_id probability",
            *(("boosted_plain", *score) for score in scores),
        ),
        receipt_lines=rows(
            "customer_id signal_date price",
            *(
                (customer, datetime(year, 1, 1), Decimal(price))
                for customer, year, price in spend
            ),
        ),
    ) == [(1, 5, 12), (2, 1, 10), (3, 2, 10)]


def test_isotonic_recalibration_pools_decreasing_rates_and_interpolates(worked):
    # Customer 1 is held out, 2 (retained) and 3 (churned) are used for training, and 9 is unknown.
    train_scores = [
        (2, 0.2),
        (3, 0.4),
        (2, 0.6),
        (2, 0.6),
        (3, 0.8),
        (3, 0.8),
        (3, 0.8),
        (2, 0.8),
    ]
    scores = [
        ("a", *score)
        for score in [*train_scores, (1, 0.1), (1, 0.3), (9, 1.0), (9, 1.1)]
    ]
    assert worked(
        "recalibrate_scores",
        "run_name probability customer_id used_in_fit calibrated_probability",
        customer_accounts=SHOP["customer_accounts"],
        past_scores=rows(
            "run_name customer_id probability", *scores, ("b", 1, 0.5), ("c", 3, 0.5)
        ),
    ) == [
        ("a", 0.1, 1, False, 0),
        ("a", 0.2, 2, True, 0),
        ("a", 0.3, 1, False, approx(1 / 6)),
        ("a", 0.4, 3, True, approx(1 / 3)),
        ("a", 0.6, 2, True, approx(1 / 3)),
        ("a", 0.8, 2, True, 0.75),
        ("a", 0.8, 3, True, 0.75),
        ("a", 1.0, 9, False, 0.75),
        ("b", 0.5, 1, False, None),
        ("c", 0.5, 3, True, 1),
    ]


def test_feature_coverage_summary_and_separation(worked):
    accounts = [(1, 2, 1997), (2, 2, 1977), (3, 1, 1987), (4, 1, None)]
    accounts += [(5, 2, 1987), (6, None, 1987), (7, 1, 1987)]
    counters = dict.fromkeys(SESSION_COUNTERS, 0)
    tables = {
        "customer_accounts": rows(
            "date_created customer_id churn_label year_of_birth",
            *((datetime(2016, 1, 1), *account) for account in accounts),
        ),
        "receipt_lines": rows(
            "customer_id receipt_id item_qty price",
            *((c, c, 1, Decimal(c)) for c in (1, 2, 3, 4)),
        ),
        "web_sessions": [
            {"customer_id": customer, **counters} for customer in range(1, 7)
        ],
    }
    assert worked("feature_coverage", "*", **tables) == [
        ("complete", 3, 3, 2, 2 / 3),
        ("no_label", 1, 0, 0, None),
        ("no_receipt", 1, 1, 1, 1),
        ("no_session", 1, 1, 0, 0),
        ("profile_gap", 1, 1, 0, 0),
    ]
    summary = {row[:2]: row[2:] for row in worked("feature_summary", "*", **tables)}
    assert summary["age", 0] == (1, 1, 0, 30, 30, 30, None)
    assert summary["sum_orders", 1] == approx((2, 1, 0, 1, 1.5, 2, math.sqrt(0.5)))
    separation = worked("feature_separation", "feature roc_auc ks", **tables)
    assert {("age", 0.5, 0.5), ("sum_orders", 0, 1), ("male", 0.5, 0)} < set(separation)
