"""Tests for purchase, return and session reports against hand-calculated results."""

import math
from datetime import date, datetime, timedelta
from decimal import Decimal

from pytest import approx

from tests.support import rows

NOW = datetime(2017, 1, 1)
TICK = timedelta(microseconds=1)
ACCOUNTS = rows("customer_id churn_label", (1, 2), (2, 1))


def days_ago(days: float) -> datetime:
    return NOW - timedelta(days)


def test_returns_match_by_line_or_report_first_mismatched_join_key(worked):
    join_keys = "customer_id receipt_id product_id"
    tables = {
        "customer_accounts": ACCOUNTS,
        "receipt_lines": rows(
            join_keys, (1, 10, 5), (1, 10, 5), (1, 10, None), (1, None, 6), (9, 90, 5)
        ),
        "return_lines": rows(
            f"{join_keys} return_id",
            (1, 10, 5, 1),
            (1, 10, 5, 2),
            (1, 10, None, None),
            (1, None, 6, 4),
            (9, 90, 5, 5),
            (2, 10, 5, 6),
            (1, 10, 7, 7),
            (1, 11, 5, 8),
        ),
    }
    assert worked("match_returns", "product_id is_matched return_id", **tables) == [
        *[(5, True, 1)] * 2,
        *[(5, True, 2)] * 2,
        (6, False, None),
        (None, True, None),
    ]
    assert worked("unmatched_returns", "return_id reason", **tables) == [
        (4, "unknown_receipt"),
        (5, "unknown_customer"),
        (6, "other_buyer"),
        (7, "product_not_on_receipt"),
        (8, "unknown_receipt"),
    ]


def test_browsing_window_starts_exactly_seven_days_before_order(worked):
    assert worked(
        "browsing_before_purchase",
        "receipt_id sessions_7d product_views_7d last_session_at",
        receipt_lines=rows(
            "customer_id receipt_id signal_date",
            (1, 10, days_ago(20)),
            (1, 10, days_ago(19)),
            (1, 11, days_ago(1)),
            (2, 12, days_ago(1)),
        ),
        web_sessions=rows(
            "customer_id start_time product_view_count",
            (1, days_ago(27) - TICK, 1),
            (1, days_ago(27), 2),
            (1, days_ago(20), None),
            (1, days_ago(20) + TICK, 8),
        ),
    ) == [(10, 2, 2, days_ago(20)), (11, 0, 0, days_ago(20) + TICK), (12, 0, 0, None)]


def test_lookback_window_includes_start_and_excludes_end(worked):
    assert worked(
        "recent_activity_features",
        "customer_id days_since_order orders_30d spend_30d orders_90d"
        " days_since_session sessions_30d",
        customer_accounts=ACCOUNTS,
        receipt_lines=rows(
            "customer_id receipt_id signal_date price",
            (1, 10, days_ago(30), Decimal(1)),
            (1, 11, days_ago(30) - TICK, Decimal(2)),
            (1, None, days_ago(2.5), Decimal(4)),
            (1, 12, NOW, Decimal(8)),
        ),
        web_sessions=rows("customer_id start_time", (1, NOW - TICK), (1, None)),
    ) == [(1, 2, 1, 5, 2, 0, 1), (2, None, 0, 0, 0, None, 0)]


def test_purchase_gap_median_with_even_count_and_repurchase_survival(worked):
    orders = [(1, 23), (1, 23), (1, 22), (1, 19), (1, 11), (2, 2.5), (2, 1.25), (9, 5)]
    tables = {
        "customer_accounts": ACCOUNTS,
        "receipt_lines": rows(
            "customer_id receipt_id signal_date",
            *(
                (customer, receipt_id, days_ago(days))
                for receipt_id, (customer, days) in enumerate(orders)
            ),
        ),
    }
    assert worked("purchase_gap_features", "*", **tables) == [
        (1, 5, 0, 2, 3, 8, True),
        (2, 2, 1.25, 1.25, 1.25, 1.25, False),
    ]
    assert worked("repurchase_survival", "*", **tables) == [
        (None, 0, 7, 1, 0, approx(6 / 7)),
        (None, 1, 6, 2, 1, approx(4 / 7)),
        (None, 3, 3, 1, 0, approx(8 / 21)),
        (None, 8, 2, 1, 0, approx(4 / 21)),
        (None, 11, 1, 0, 1, approx(4 / 21)),
    ]


def test_return_rates_count_lines_once_and_break_reason_ties_by_code_point(worked):
    reasons = ["big", "big", "Small", "Small", "", "", ""]
    assert worked(
        "product_return_rates",
        "*",
        receipt_lines=rows(
            "customer_id receipt_id product_id price",
            (1, 10, 5, Decimal(3)),
            (1, 11, 5, Decimal(4)),
            (1, 10, 6, Decimal(5)),
        ),
        return_lines=rows(
            "customer_id receipt_id product_id return_id return_reason",
            *((1, 10, 5, 1, reason) for reason in reasons),
            (1, 10, 6, None, "no parcel"),
        ),
    ) == [(5, 2, 1, 0.5, 3, "Small"), (6, 1, 0, 0, 0, None)]


def test_funnel_stages_are_counted_independently(worked):
    sessions = [
        (1, 1, 1, 0),
        (1, None, 2, 1),
        (1, 3, -1, None),
        (1, 0, 1, None),
        (9, 1, 1, 1),
    ]
    assert worked(
        "browsing_funnel",
        "*",
        customer_accounts=ACCOUNTS,
        web_sessions=rows(
            "start_time customer_id product_view_count products_added_to_bag_count"
            " products_purchased_total_count",
            *((days_ago(1), *session) for session in sessions),
        ),
    ) == [(date(2016, 12, 1), None, 1, 4, 1, 2, 0, 3, 1, 2, 0.25)]


def test_cohorts_and_snapshots_use_calendar_months(worked):
    november = datetime(2016, 11, 1)
    december = datetime(2016, 12, 1)
    tables = {
        "customer_accounts": rows(
            "customer_id date_created", (1, december - TICK), (2, november)
        ),
        "receipt_lines": rows(
            "customer_id receipt_id signal_date price",
            (1, 10, november - TICK, Decimal(1)),
            (1, 11, november, None),
            (1, 12, december, Decimal(4)),
        ),
    }
    assert worked("cohort_retention", "*", **tables) == [
        (november.date(), 0, 2, 1, 0.5, 0),
        (november.date(), 1, 2, 1, 0.5, 4),
    ]
    columns = "customer_id snapshot_date sum_orders count_orders"
    assert worked("monthly_feature_snapshots", columns, **tables) == [
        (1, december.date(), 1, 1),
        (1, NOW.date(), 5, 2),
        (2, december.date(), None, 0),
        (2, NOW.date(), None, 0),
    ]


def test_null_segment_is_distinct_from_subtotal(worked):
    result = worked(
        "churn_rate_by_segment",
        "rolled_up gender customers leavers spend leaver_spend",
        customer_accounts=rows(
            "customer_id churn_label gender", (1, 2, None), (2, 0, "F"), (3, None, "F")
        ),
        receipt_lines=rows(
            "customer_id price", (1, Decimal(3)), (1, Decimal(3)), (2, Decimal(1))
        ),
    )
    assert len(result) == 12
    assert [row for row in result if row[0] in (3, 7)] == [
        (3, "F", 1, 0, 1, 0),
        (3, None, 1, 1, 6, 6),
        (7, None, 2, 1, 7, 6),
    ]


def test_audits_count_invalid_rows_including_duplicates(worked):
    tables = {
        "customer_accounts": rows("customer_id date_created", (1, days_ago(5))),
        "receipt_lines": rows(
            "customer_id signal_date item_qty division_id",
            *[(1, days_ago(6), -1, 4)] * 2,
            (1, days_ago(5), 0, 9),
            (None, None, 1, 4),
            (9, days_ago(1), None, None),
        ),
    }
    assert worked("input_quality_report", "*", **tables)[:2] == [
        ("receipt_lines", 5, 1, 1, 1, 1, 2, 2, days_ago(6), days_ago(1)),
        ("return_lines", 0, 0, 0, 0, 0, 0, 0, None, None),
    ]
    columns = "column_name code is_listed row_count customers share"
    audit_rows = worked("code_domain_audit", columns, **tables)
    assert [row[1:] for row in audit_rows if row[0] == "division_id"] == [
        ("4", True, 3, 1, 0.6),
        ("9", False, 1, 1, 0.2),
        (None, False, 1, 1, 0.2),
    ]


def test_psi_detects_drift_when_counter_changes_bucket(worked):
    sessions = rows(
        "start_time page_view_count product_view_count",
        *[(days_ago(400), 3, 4), (days_ago(1), 4, 7)] * 2,
    )
    psi = dict(
        worked("session_counter_drift", "counter_name psi", web_sessions=sessions)
    )
    assert psi.pop("page_view_count") == approx(2 * (0.3 - 0.1) * math.log(3))
    assert list(psi.values()) == [0] * 8


def test_drift_is_detected_only_for_shifted_features(worked):
    weekly_events = [
        (customer, week, days_ago(7 * week + 1))
        for customer in range(1, 5)
        for week in range(60)
    ]
    drift = worked(
        "feature_drift",
        "feature chance_higher ks",
        customer_accounts=rows(
            "customer_id date_created", *((c, days_ago(900)) for c in range(1, 5))
        ),
        receipt_lines=rows(
            "customer_id receipt_id signal_date price item_qty",
            *(
                (customer, week, ts, Decimal(customer), 1)
                for customer, week, ts in weekly_events
            ),
        ),
        web_sessions=rows(
            "customer_id start_time page_view_count",
            *(
                (customer, ts, customer + 10 * (week < 13))
                for customer, week, ts in weekly_events
            ),
        ),
    )
    assert {
        (name, 0.5, 0) for name in ("sum_orders", "count_orders", "session_count")
    } < set(drift)
    assert [row for row in drift if row[2]] == [
        (f"{statistic}_page_view_count", 1, 1) for statistic in ("max", "mean", "min")
    ]
