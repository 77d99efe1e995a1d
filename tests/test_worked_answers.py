"""Test plans on small synthetic datasets against hand-computed results.

Each dataset is designed to detect changes in tie-breaking, null handling or range boundaries.
"""

import math
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from tests.support import arrow_table, sorted_rows, make_records, collect_rows
from tillrank.plans import discover_plans
from tillrank.schemas import TABLES

PLANS = discover_plans()

# Inclusive start and end date keys of the report period and the top-days period.
FIRST = 2451146
LAST = 2452268
BEST_FIRST = 2451392
BEST_LAST = 2451894
# Date keys for 2000-01-01 (a Saturday) and 2001-01-01.
DAY, NEXT_YEAR = 2451545, 2451911


@pytest.fixture
def check(spark, tmp_path):
    """Return a helper that runs a plan on tables given as ``(columns, rows)`` and asserts the expected output."""

    def assert_plan_output(plan_name, sales, expected, **extra_tables):
        for name, (columns, rows) in {"store_sales": sales, **extra_tables}.items():
            pq.write_table(
                arrow_table(TABLES[name], make_records(columns, rows)),
                tmp_path / f"{name}.parquet",
            )
        actual = collect_rows(PLANS[plan_name](spark, str(tmp_path)))
        rounded = [
            tuple(
                round(cell, 6) + 0.0 if isinstance(cell, float) else cell
                for cell in row
            )
            for row in actual
        ]
        assert sorted_rows(rounded) == sorted_rows(expected)

    return assert_plan_output


def paid(*rows):
    return "sold_date_sk store_sk net_paid", rows


def test_previous_rank_is_null_after_missing_month(check):
    december = DAY - 1
    february = DAY + 31
    march = DAY + 60
    sales = paid(
        (december, 2, 5),
        (december, 1, 5),
        (DAY, 1, 1),
        (DAY, 2, 2),
        (february, 2, 3),
        (march, 1, 4),
    )
    expected = [
        (199912, 1, "5.00", 1, None, None),
        (199912, 2, "5.00", 2, None, None),
        (200001, 2, "2.00", 1, 2, 1),
        (200001, 1, "1.00", 2, 1, -1),
        (200002, 2, "3.00", 1, 1, 0),
        (200003, 1, "4.00", 1, None, None),
    ]
    check("monthly_store_rank_movement", sales, expected)


def test_growth_requires_positive_prior_year_revenue(check):
    sales = paid(
        (DAY - 1, 1, -2),
        (DAY, 1, 4),
        (NEXT_YEAR, 1, 5),
        (DAY - 1, 2, 1),
        (DAY, 2, None),
        (NEXT_YEAR, 2, 3),
    )
    expected = [
        (1, 1999, "-2.00", None, None),
        (1, 2000, "4.00", "-2.00", None),
        (1, 2001, "5.00", "4.00", 0.25),
        (2, 1999, "1.00", None, None),
        (2, 2001, "3.00", None, None),
    ]
    check("store_year_over_year", sales, expected)


def test_rolling_window_spans_28_calendar_days(check):
    sales = paid(
        (DAY, 1, 1), (DAY, 1, 1), (DAY + 5, 1, None), (DAY + 27, 1, 4), (DAY + 28, 1, 8)
    )
    expected = [
        (1, DAY, "2.00", "2.00", 1),
        (1, DAY + 27, "4.00", "6.00", 2),
        (1, DAY + 28, "8.00", "12.00", 2),
    ]
    check("rolling_store_revenue", sales, expected)


def test_top_days_are_limited_to_ten_per_store_and_ranked_globally(check):
    rows = [(BEST_FIRST + offset, 1, 5) for offset in range(-1, 11)] + [
        (BEST_LAST, None, 6),
        (BEST_LAST + 1, None, 9),
    ]
    expected = [
        (1, offset + 1, BEST_FIRST + offset, "5.00", offset + 2) for offset in range(10)
    ]
    check(
        "top_days_per_store", ("sold_date_sk store_sk net_paid_inc_tax", rows), expected
    )


def test_peak_hour_ties_resolve_to_earliest_hour(check):
    rows = [
        (DAY, 3599, 1, 2),
        (DAY + 7, 0, 1, 1),
        (DAY, 3600, 1, 3),
        (DAY, 86400, 1, 50),
        (DAY, -1, 1, 50),
    ]
    rows += [(DAY + 2, 86399, 1, -4)]
    expected = [(1, 6, 0, "3.00", "6.00"), (1, 1, 23, "-4.00", "-4.00")]
    check(
        "peak_trading_hours",
        ("sold_date_sk sold_time_sk store_sk net_paid", rows),
        expected,
    )


def test_sales_gap_requires_seven_days_without_sales(check):
    sales = paid(
        (0, 1, 1),
        (DAY, 1, 1),
        (DAY + 7, 1, None),
        (DAY + 15, 1, 1),
        (DAY + 10, None, 1),
        (DAY + 40, 2, 1),
    )
    check("store_sales_gaps", sales, [(1, DAY + 8, DAY + 14, 7)])


def test_null_rules_differ_on_null_item_and_store_keys(check):
    rows = [
        (DAY, 1, 1, 9),
        (DAY, 2, 1, 4),
        (DAY, 2, None, 4),
        (DAY, None, 1, 3),
        (DAY, 3, 1, 3),
        (DAY, 4, 1, None),
    ]
    expected = [
        (1, 9, 1, 9, 1, True),
        (2, 8, 2, 4, 2, False),
        (None, 3, 3, None, None, False),
        (3, 3, 4, 3, 3, False),
        (4, None, 5, None, None, False),
    ]
    check(
        "compare_null_rules", ("sold_date_sk store_sk item_sk quantity", rows), expected
    )


def test_join_rules_differ_on_duplicate_keys_null_floor_space_and_missing_sales(check):
    sales = paid(
        (DAY, 1, 1),
        (DAY, 2, 2),
        (DAY, 3, 3),
        (DAY, 5, 5),
        (LAST + 1, 6, 6),
        (DAY, None, 7),
    )
    stores = "store_sk floor_space", [
        (1, 0),
        (2, 9),
        (2, None),
        (3, None),
        (4, 9),
        (None, 9),
    ]
    expected = [
        (1, 1, "1.00", "1.00", "1.00", True),
        (2, 2, "4.00", "2.00", "2.00", False),
        (3, 1, "3.00", None, None, False),
        (4, 1, None, None, "0.00", False),
        (5, 0, None, None, None, False),
    ]
    check("compare_join_rules", sales, expected, store=stores)


def test_coverage_audit_reports_first_matching_exclusion_reason(check):
    rows = [
        (None, None, 1),
        (FIRST - 1, None, 2),
        (LAST + 1, 1, 2),
        (DAY, None, None),
        (DAY, 7, None),
    ]
    rows += [(DAY, 7, 3), (DAY, 2, 5), (FIRST, 1, 6), (LAST, 1, 6)]
    expected = [
        ("no_day", 1, 0, "1.00"),
        ("outside_range", 2, 1, "4.00"),
        ("no_store", 1, 0, None),
        ("no_amount", 1, 1, None),
        ("unlisted_store", 1, 1, "3.00"),
        ("no_floor_space", 1, 1, "5.00"),
        ("counted", 2, 1, "12.00"),
    ]
    stores = "store_sk floor_space", [(1, None), (1, 9), (2, None)]
    check("revenue_coverage_audit", paid(*rows), expected, store=stores)


def test_duplicates_must_match_on_all_columns(check):
    rows = (
        [(1, 5, 7, None, 2)] * 3
        + [(1, 5, 7, 1, 2)]
        + [(None, None, None, None, None)] * 2
    )
    expected = [(1, 4, 2, "8.00", "4.00"), (None, 2, 1, "0.00", "0.00")]
    check(
        "repeated_sales_audit",
        ("store_sk ticket_number item_sk promo_sk net_paid", rows),
        expected,
    )


def test_revenue_is_divided_by_smallest_positive_floor_space(check):
    sales = paid((DAY, 2, 1), (DAY, 1, 2), (DAY, 3, 9))
    stores = "store_sk floor_space", [
        (1, 0),
        (1, 8),
        (1, 16),
        (1, 8),
        (2, 4),
        (3, 0),
        (3, -1),
        (4, 1),
    ]
    check(
        "revenue_per_floor_space",
        sales,
        [(1, 8, "2.00", 0.25, 1), (2, 4, "1.00", 0.25, 2)],
        store=stores,
    )


def test_rollup_uses_store_row_with_lowest_company_id(check):
    stores = "store_sk company_id division_id", [
        (1, None, 1),
        (1, 6, 1),
        (1, 5, None),
        (1, 5, 8),
    ]
    expected = [
        ("store", 5, 8, 1, 1, "1.00"),
        ("store", None, None, 2, 1, "2.00"),
        ("store", None, None, None, 1, "4.00"),
        ("division", 5, 8, None, 1, "1.00"),
        ("division", None, None, None, 2, "6.00"),
        ("company", 5, None, None, 1, "1.00"),
        ("company", None, None, None, 2, "6.00"),
        ("chain", None, None, None, 3, "7.00"),
    ]
    sales = paid((DAY, 1, 1), (DAY, 1, None), (DAY, 2, 2), (DAY, None, 4))
    check("company_revenue_rollup", sales, expected, store=stores)


def test_overlapping_versions_resolve_by_latest_start_then_lowest_key(check):
    jan_1, jan_3, jan_4 = (date(2000, 1, day) for day in (1, 3, 4))
    versions = [
        (1, "A", jan_1, None),
        (1, "B", jan_1, None),
        (3, "A", jan_3, jan_4),
        (2, "A", jan_3, jan_3),
    ]
    versions += [(4, "A", None, None), (None, "A", jan_4, None), (9, None, jan_1, None)]
    sales = paid(
        (DAY - 1, 4, 1),
        (DAY, 1, 2),
        (DAY + 2, 1, 4),
        (DAY + 3, 3, 8),
        (DAY + 4, 2, 16),
        (DAY, 9, 32),
    )
    expected = [
        ("A", None, 1, 0, "1.00"),
        ("A", 1, 2, 1, "18.00"),
        ("A", 2, 1, 1, "4.00"),
        ("A", 3, 1, 0, "8.00"),
    ]
    stores = "store_sk store_id rec_start_date rec_end_date", versions
    check("revenue_by_store_version", sales, expected, store=stores)


def test_state_normalisation_trims_spaces_and_uppercases_only_ascii(check):
    stores = "store_sk state", [
        (1, " tn "),
        (1, "TN"),
        (2, "é\t"),
        (3, "  "),
        (4, None),
        (None, "TN"),
    ]
    sales = paid((DAY, 1, 1), (DAY, 2, None), (DAY, 3, 4), (DAY, 4, 8), (DAY, None, 16))
    expected = [("TN", DAY, 2, "2.00"), ("é\t", DAY, 1, None), (None, DAY, 2, "12.00")]
    check("daily_state_revenue", sales, expected, store=stores)


def test_ranks_only_declining_items_and_treats_missing_year_as_zero(check):
    rows = [
        (DAY, 1, 4, 2),
        (NEXT_YEAR - 1, 1, 3, 5),
        (NEXT_YEAR, 1, 3, 3),
        (NEXT_YEAR + 364, 1, 2, -2),
        (DAY, 1, 9, 7),
    ]
    rows += [
        (DAY - 1, 1, 5, 50),
        (NEXT_YEAR + 365, 1, 9, 50),
        (DAY, 2, 1, 1),
        (NEXT_YEAR, 2, 1, 1),
    ]
    expected = [(1, 1, 9, 7, 0, 7), (1, 2, 2, 0, -2, 2), (1, 3, 3, 5, 3, 2)]
    check(
        "steepest_item_declines",
        ("sold_date_sk store_sk item_sk quantity", rows),
        expected,
    )


def test_zero_quantity_counts_as_sold_but_null_does_not(check):
    rows = [
        (DAY, 1, 7, 9),
        (DAY, 1, 8, 0),
        (DAY, 1, 9, None),
        (DAY, 3, 9, 5),
        (DAY, 2, 8, 6),
        (DAY, 2, 9, -1),
    ]
    rows += [(DAY, None, 6, 1), (LAST + 1, 2, 7, 1)]
    expected = [(1, 9, 4, 2), (2, 7, 9, 1)]
    check(
        "unsold_items_in_top_stores",
        ("sold_date_sk store_sk item_sk quantity", rows),
        expected,
    )


def test_running_share_accumulates_ties_row_by_row_and_can_exceed_one(check):
    rows = [(2, 3), (1, 3), (3, -2), (None, 9), (4, None)]
    expected = [
        (1, "3.00", 1, "3.00", 0.75),
        (2, "3.00", 2, "6.00", 1.5),
        (3, "-2.00", 3, "4.00", 1.0),
    ]
    check("item_revenue_concentration", ("item_sk net_paid", rows), expected)


def test_least_profitable_items_include_ties_at_cutoff(check):
    rows = [
        (DAY, 1, item, profit) for item, profit in enumerate([-9, -9, -5, -5, -1])
    ] + [(DAY, 2, 1, 0)]
    expected = [
        (1, 0, "-9.00", 1),
        (1, 1, "-9.00", 1),
        (1, 2, "-5.00", 3),
        (1, 3, "-5.00", 3),
    ]
    check(
        "least_profitable_items_per_store",
        ("sold_date_sk store_sk item_sk net_profit", rows),
        expected,
    )


def test_packed_list_is_sorted_by_quantity_then_numeric_key(check):
    rows = [
        (0, 1, 4, 15),
        (0, 1, 10, 1),
        (0, 1, 10, 1),
        (0, 1, 9, 2),
        (0, 1, 30, -1),
        (0, 1, 5, None),
        (0, 1, None, 1),
    ]
    expected = [(1, 0, 4, "30,-1|9,2|10,2|4,15|")]
    check(
        "packed_item_lists", ("sold_date_sk store_sk item_sk quantity", rows), expected
    )


def test_long_packed_list_is_split_into_parts(check):
    rows = [(0, 1, item, 100 - item) for item in range(51)]
    first_part = "".join(f"{item},{100 - item}|" for item in range(50, 0, -1))
    expected = [(1, 0, 1, 50, first_part), (1, 0, 2, 1, "0,100|")]
    check(
        "packed_item_list_parts",
        ("sold_date_sk store_sk item_sk quantity", rows),
        expected,
    )


def test_elasticity_requires_ten_lines_and_two_distinct_prices(check):
    rows = (
        [(1, 1, 8), (1, 2, 2)] * 5
        + [(2, 1, 3), (2, 5, 3)] * 5
        + [(3, 2, units) for units in range(1, 11)]
    )
    rows += [(4, price, 1) for price in range(10)] + [(4, 3, 0), (4, 3, -1)]
    expected = [
        (1, 10, -2.0, round(math.log(8), 6)),
        (2, 10, 0.0, round(math.log(3), 6)),
    ]
    check("item_price_elasticity", ("item_sk sales_price quantity", rows), expected)


def test_lift_counts_all_tickets_and_deduplicates_items_per_ticket(check):
    tickets = {
        1: [1, 2, 2, 3],
        2: [1, 2, 3],
        3: [1, 2],
        4: [1],
        5: [9],
        6: [None],
        None: [1, 2, 3],
    }
    rows = [(ticket, item) for ticket, items in tickets.items() for item in items]
    check(
        "items_bought_together",
        ("ticket_number item_sk", rows),
        [(1, 2, 3, 4, 3, 1.25)],
    )


def test_top_customers_are_limited_to_ten_with_ties_broken_by_key(check):
    rows = [(DAY, 1, customer, None, 5) for customer in range(11)]
    rows += [
        (FIRST, 1, 20, 7, 3),
        (LAST, 1, 20, 7, 3),
        (LAST + 1, 1, 20, 8, 1),
        (DAY, 1, 20, 9, None),
    ]
    rows += [(DAY, 1, None, 1, 99)]
    expected = [
        (1, 1, 20, "6.00", 1, LAST),
        *((1, customer + 2, customer, "5.00", 0, DAY) for customer in range(9)),
    ]
    check(
        "top_customers_per_store",
        ("sold_date_sk store_sk customer_sk ticket_number net_paid", rows),
        expected,
    )


def test_promotion_with_null_profit_ranks_last(check):
    rows = [
        (3, 1, 1, 2, None, -1),
        (2, 1, 1, 1, 1, -3),
        (2, 1, 2, None, 1, 2),
        (1, None, None, None, None, None),
    ]
    rows += [(None, 1, 1, 9, 9, 9)]
    expected = [
        (2, "1.00", "2.00", "-1.00", 1, 2, 1),
        (3, "2.00", None, "-1.00", 1, 1, 2),
        (1, None, None, None, 0, 0, 3),
    ]
    check(
        "promotion_ranking",
        ("promo_sk store_sk item_sk net_paid ext_discount_amt net_profit", rows),
        expected,
    )


def test_ticket_statistics_use_lower_median(check):
    rows = [
        (1, 1, -1),
        (1, 2, 1),
        (1, 2, 1),
        (1, 3, 5),
        (1, 4, 9),
        (1, 5, None),
        (1, None, 7),
    ]
    rows += [(2, 1, 1), (2, 2, 4), (2, 3, 8)]
    expected = [(1, 4, 1.25, "2.00", "9.00"), (2, 3, 1.0, "4.00", "8.00")]
    check(
        "ticket_statistics_per_store",
        ("store_sk ticket_number net_paid", rows),
        expected,
    )


def test_corrections_void_lines_or_move_them_into_report_period(check):
    columns = "ticket_number item_sk sold_date_sk store_sk net_paid"
    sales = columns, [(1, 1, DAY, 1, 1)] * 2 + [
        (2, 1, DAY, 2, 5),
        (3, 1, LAST + 1, 2, 9),
        (None, 1, DAY, 2, 1),
    ]
    early = datetime(2003, 1, 1)
    late = datetime(2003, 1, 2)
    changes = [
        (9, early, False, 1, 1, DAY, 1, 7),
        (1, late, True, 1, 1, DAY, 1, 7),
        (2, late, False, 3, 1, LAST, 3, 6),
    ]
    changes += [(3, late, False, None, 1, DAY, 4, 1)]
    expected = [
        (1, "2.00", None, 1, None),
        (2, "6.00", "6.00", 2, 1),
        (3, None, "6.00", None, 2),
    ]
    corrections = f"correction_id issued_at voided {columns}", changes
    check("restate_store_ranking", sales, expected, store_sales_corrections=corrections)


def test_revenue_change_decomposes_into_five_effects(check):
    rows = [
        (DAY, 1, 1, 4, 10),
        (NEXT_YEAR, 1, 1, 6, 18),
        (DAY, 1, 2, -1, -2),
        (NEXT_YEAR, 1, 2, 1, 5),
    ]
    rows += [
        (DAY, 1, 3, 2, 4),
        (NEXT_YEAR, 1, 4, 0, 1),
        (NEXT_YEAR, 1, 5, None, 50),
        (DAY - 1, 2, 1, 1, 1),
    ]
    expected = [(1, "12.00", 5.0, 3.0, "7.00", "-4.00", "1.00")]
    check(
        "explain_revenue_change",
        ("sold_date_sk store_sk item_sk quantity net_paid", rows),
        expected,
    )


def test_refund_matches_latest_purchase_as_of_refund_date(check):
    purchases = [
        (1, 5, 99, 1),
        (1, 7, None, 1),
        (1, 7, 20, None),
        (1, 7, 20, 4),
        (1, 7, 20, 3),
        (1, 7, 10, 2),
    ]
    purchases += [(1, 9, None, None), (None, 1, 1, 1), (1, None, 1, 1)]
    refunds = [(1, 4), (1, 7), (1, 7), (1, 8), (1, 9), (1, None), (None, 9)]
    rows = [(*purchase, 6, 1) for purchase in purchases] + [
        (*refund, 50, 8, 6, -1) for refund in refunds
    ]
    no_match = (None, None, None)
    matches = [
        no_match,
        (7, 20, 3),
        (7, 20, 3),
        (7, 20, 3),
        (9, None, None),
        no_match,
        no_match,
    ]
    expected = [
        (50, 6, customer, 8, day, None, *match)
        for (customer, day), match in zip(refunds, matches)
    ]
    sales = "customer_sk sold_date_sk ticket_number store_sk item_sk quantity", [
        *rows,
        (1, 8, 77, 1, 6, 0),
    ]
    check("match_refunds_to_purchases", sales, expected)


def test_summary_includes_boundary_dates_and_excludes_stores_with_null_revenue(check):
    rows = [
        (FIRST, 10, 1),
        (LAST, 10, 1),
        (FIRST - 1, 10, -9),
        (DAY, 9, 2),
        (DAY, 9, None),
        (LAST + 1, 9, 9),
    ]
    expected = [(1, "ss_store_sk_9", "2.00"), (2, "ss_store_sk_10", "2.00")]
    check(
        "lowest_stores_from_summary",
        paid(*rows, (DAY, 3, None), (DAY, None, 0)),
        expected,
    )
