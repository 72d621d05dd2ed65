"""Small test cases with hand-computed results, covering ties, nulls, duplicates and boundaries.

The malformed lines and rows are synthetic.
"""

from datetime import date, timedelta
from decimal import Decimal
from math import inf, nan

import pytest

from ordermill.jobs import changes, deliveries, holidays, products, quality, shipments
from ordermill.schemas import STORED_TABLES
from tests.support.compare import assert_same_rows
from tests.support.tables import (
    parse_timestamp,
    calendar_day,
    change_row,
    order,
    shipment,
    write_tables,
)

day = date.fromisoformat

DROP_DATE = day("2022-09-01")

# A Friday holiday, a Saturday off, a working Sunday, a Monday with null working_day and a working Tuesday.
NEW_YEAR_CALENDAR = [
    calendar_day(f"2021-01-0{day_of_month}", is_working_day)
    for day_of_month, is_working_day in enumerate(
        [False, False, True, None, True], start=1
    )
]


@pytest.fixture
def expect(spark, source):
    """Return a helper that runs a job on the given tables (all others empty) and checks its rows."""

    def assert_job_output(job, expected_rows, **tables):
        write_tables(source, **dict.fromkeys(STORED_TABLES, ()) | tables)
        assert_same_rows(job(spark, source).collect(), expected_rows)

    return assert_job_output


def priced_order(
    order_date: str | None,
    total_price: float | None,
    product_id=1,
    customer=100,
    quantity=1,
) -> tuple:
    return (
        1,
        customer,
        parse_timestamp(order_date),
        product_id,
        1.0,
        quantity,
        total_price,
    )


def review_file(file_name: str, *lines: str, first: int = 1) -> list[tuple]:
    return [
        ("reviews", DROP_DATE, file_name, line_number, line)
        for line_number, line in enumerate(lines, first)
    ]


SWAPPED_HEADER = "review,product_id"
MESSY_FILES = [
    *review_file(
        "a", SWAPPED_HEADER, "5,1", "", "five,", '"5,1', "5,1,0", SWAPPED_HEADER
    ),
    *review_file("b", "product_id,review,review", "1,5,5"),
    *review_file("c", '"product_id","review"', "1,2147483648", "1,2147483647", "1,0"),
    *review_file("d", "product_id, Review"),
    *review_file("e", "1,5", first=2),
]


def test_product_scorecard(expect):
    expect(
        products.product_scorecard,
        [
            (
                1,
                "Zed",
                3,
                17,
                0.0,
                0.0,
                0.0,
                0.0,
                66.67,
                day("2021-01-01"),
                True,
                3,
                66.67,
                33.33,
            ),
            (
                2,
                None,
                1,
                1,
                100.0,
                0.0,
                0.0,
                0.0,
                0.0,
                day("2021-03-03"),
                None,
                0,
                None,
                None,
            ),
            (3, None, 1, 2, 0.0, 100.0, 0.0, 0.0, 0.0, None, None, 1, 100.0, 0.0),
        ],
        fact_reviews=[(1, 5), (1, 5), (1, 7), (2, 1), (3, 2)],
        fact_orders=[
            *(order(1, "2021-01-01 23:00"), order(2, "2021-01-05")),
            *(order(3, "2021-03-03", 2), order(4, None, 3), order(5, "2021-01-01", 4)),
        ],
        fact_shipment_deliveries=[
            *(shipment(1, 1, "2021-01-07 01:00"), shipment(2, 1, "2021-01-06")),
            *(shipment(3, 2, "2021-02-01", "2021-02-02"), shipment(4, 4, "2021-02-01")),
        ],
        dim_products=[(1, "apple"), (1, "Zed"), (1, None), (2, None)],
        dim_dates=NEW_YEAR_CALENDAR,
    )


def test_top_reviewed_products(expect):
    expect(
        lambda spark, source: products.top_reviewed_products(spark, source, places=2),
        [(1, 9, "A", 3, 11, 11 / 3), (2, 4, None, 2, 2, 1.0)],
        fact_reviews=[(9, 5), (9, 0), (9, 6), (5, 5), (5, 5), (4, 1), (4, 1)],
        dim_products=[(9, "B"), (9, "A"), (5, "C"), (5, "C")],
    )


def test_monthly_best_products(expect):
    expect(
        products.monthly_best_products,
        [
            (day("2021-01-01"), 1, 9, "Lamp", 3, -1, 4.0, 50.0),
            (day("2021-01-01"), 2, 1, None, 1, 1, 0.0, 16.67),
            (day("2021-01-01"), 3, 2, None, 1, 1, 0.0, 16.67),
            (day("2021-02-01"), 1, 3, None, 1, 1, 2.0, 100.0),
        ],
        fact_orders=[
            *(
                priced_order("2021-01-31 23:59", total_price, 9)
                for total_price in (4.0, nan)
            ),
            priced_order("2021-01-01", inf, 9, quantity=-3),
            *(priced_order("2021-01-02", None, product_id) for product_id in (3, 2, 1)),
            *(priced_order("2021-02-01", 2.0, 3), priced_order(None, 2.0, 3)),
        ],
        dim_products=[(9, "Lamp")],
    )


def test_late_share_by_rating(expect):
    ratings = {1: [4, 5, 0], 2: [4, 5, 5], 3: [4, 4, 5], 4: [6]}
    expect(
        products.late_share_by_rating,
        [(Decimal("4.5"), 2, 6, 2, 33.33), (Decimal("4.0"), 1, 0, 0, None)],
        fact_reviews=[
            (product_id, rating)
            for product_id in ratings
            for rating in ratings[product_id]
        ],
        fact_orders=[
            order(1, "2021-01-01"),
            order(1, "2021-01-01"),
            order(1, "2021-01-01", 4),
        ],
        fact_shipment_deliveries=[
            shipment(1, 1, d) for d in ("2021-01-07", "2021-01-06", None)
        ],
    )


def test_conform_dim_products(expect):
    expect(
        products.conform_dim_products,
        [
            (1, "Lamp", False, 4),
            (2, "x" * 50, False, 1),
            (3, "product 3", True, 2),
            (4, "product 4", True, 0),
            (5, "product 5", True, 0),
        ],
        dim_products=[
            *((1, name) for name in ("lamp", " Lamp ", "", "A" * 51)),
            *[(2, "x" * 50 + " "), (3, None), (3, " ")],
        ],
        fact_orders=[order(1, None, 4)],
        fact_reviews=[(5, 1), (1, 1)],
    )


def test_holiday_orders_by_year(expect):
    order_dates = [
        "2021-01-01",
        "2021-01-01 23:59",
        "2021-01-02",
        "2021-01-04",
        "2021-12-24",
        None,
    ]
    expect(
        holidays.holiday_orders_by_year,
        [(2021, 3, 2, *[0] * 10, 1), (2022, 0, *[0] * 12)],
        fact_orders=[
            order(1, order_date) for order_date in [*order_dates, "2020-01-01"]
        ],
        dim_dates=[
            *NEW_YEAR_CALENDAR,
            *(
                calendar_day(holiday, False)
                for holiday in ("2021-05-03", "2021-12-24", "2022-01-01")
            ),
        ],
    )


def test_holiday_order_lift(expect):
    working_days = ["2021-01-05", "2021-01-15", "2021-01-16", "2021-06-02"]
    expect(
        holidays.holiday_order_lift,
        [
            (day("2021-01-01"), 2, 2, 0.5, 4.0),
            (day("2021-06-01"), 0, 1, 0.0, None),
            (day("2021-09-01"), 0, 0, None, None),
        ],
        fact_orders=[
            order(1, f"2021-01-{suffix}") for suffix in ("01", "01 10:00", "15", "16")
        ],
        dim_dates=[
            *map(calendar_day, working_days),
            *(calendar_day(f"2021-{month}-01", False) for month in ("01", "06", "09")),
        ],
    )


def test_product_holiday_demand(expect):
    expect(
        holidays.product_holiday_demand,
        [(1, 1, 1, 1, 3, 33.33), (2, 0, 0, 0, 1, None)],
        fact_orders=[
            *(
                order(1, f"2021-01-0{day_of_month} 12:00")
                for day_of_month in (1, 2, 3, 4, 6)
            ),
            *(order(1, None), order(2, None, 2)),
        ],
        dim_dates=NEW_YEAR_CALENDAR,
    )


def test_daily_order_trend(expect):
    expect(
        holidays.daily_order_trend,
        [
            (day("2021-01-01"), True, 3, 2, 2.5, 4 / 7),
            (day("2021-01-04"), False, 0, 0, 0.0, 3 / 7),
        ],
        fact_orders=[
            *(
                priced_order(order_date, 1.0)
                for order_date in ("2020-12-25", "2020-12-26", None)
            ),
            *(priced_order("2021-01-01", total_price) for total_price in (2.5, nan)),
            priced_order("2021-01-01 08:00", None, customer=7),
        ],
        dim_dates=NEW_YEAR_CALENDAR[::3],
    )


def test_detect_order_changes(expect):
    expect(
        changes.detect_order_changes,
        [
            (1, 5, "unchanged", ""),
            (2, 6, "update", "order_date,quantity,total_price"),
            (3, 7, "insert", ""),
        ],
        fact_orders=[
            priced_order(None, nan),
            order(2, "2022-01-01 10:00"),
            order(2, "2022-01-01", 1, 2),
        ],
        order_changes=[
            change_row(5, "2022-09-06", priced_order(None, nan)),
            change_row(4, "2022-09-07", priced_order(None, 1.0)),
            change_row(6, "2022-09-06", order(2, "2022-01-01")),
            *[change_row(7, "2022-09-06", order(3, None))] * 2,
        ],
    )


def test_shipment_merge_audit(expect):
    first_batch = [(2, 1), (2, 1), (3, 2), (4, 2)]
    second_batch = [(1, 1), (5, 2), (6, 3)]
    expect(
        changes.shipment_merge_audit,
        [(day("2022-09-06"), 4, 1, 1, 1, 1), (day("2022-09-07"), 3, 0, 1, 1, 1)],
        fact_shipment_deliveries=[shipment(1, 9)] * 2,
        shipment_changes=[
            *(
                change_row(change_id, "2022-09-06", shipment(shipment_id, 9))
                for change_id, shipment_id in first_batch
            ),
            *(
                change_row(change_id, "2022-09-07", shipment(shipment_id, 9))
                for change_id, shipment_id in second_batch
            ),
        ],
    )


def test_order_change_lag(expect):
    change_specs = [
        (1, "2022-08-31 23:00"),
        (1, "2022-08-31 23:00"),
        (2, "2022-09-01"),
        (3, None),
    ]
    expect(
        changes.order_change_lag,
        [(day("2022-09-06"), 2, 5.5, day("2022-08-31"), 2, 1)],
        order_changes=[
            change_row(change_id, "2022-09-06", order(1, d))
            for change_id, d in change_specs
        ],
    )


def test_landing_header_check(expect):
    header_results = [
        ("a", "reordered", "", 5),
        ("b", "extra", "", 1),
        ("c", "ok", "", 3),
        ("d", "missing", "review", 0),
        ("e", "no_header", "product_id,review", 1),
    ]
    expected_rows = [("reviews", DROP_DATE, *row) for row in header_results]
    expect(deliveries.landing_header_check, expected_rows, landing_lines=MESSY_FILES)


def test_landing_rejects(expect):
    rejected_lines = [
        ("a", 4, "value", "product_id", "five,"),
        ("a", 5, "shape", None, '"5,1'),
        ("a", 6, "shape", None, "5,1,0"),
        ("a", 7, "value", "product_id", "review,product_id"),
        ("b", 2, "header", None, "1,5,5"),
        ("c", 2, "value", "review", "1,2147483648"),
        ("e", 2, "header", None, "1,5"),
    ]
    expected_rows = [("reviews", DROP_DATE, *row) for row in rejected_lines]
    expect(deliveries.landing_rejects, expected_rows, landing_lines=MESSY_FILES)


def test_load_reconciliation(expect):
    file_stats = [
        ("a", 5, 1, 0, 2, 2, 4, 80.0),
        ("b", 1, 0, 1, 0, 0, 2, 100.0),
        ("c", 3, 2, 0, 0, 1, 2, 33.33),
        ("e", 1, 0, 1, 0, 0, 2, 100.0),
    ]
    expected_rows = [("reviews", DROP_DATE, *row) for row in file_stats]
    expect(deliveries.load_reconciliation, expected_rows, landing_lines=MESSY_FILES)


def test_check_not_null(expect):
    order_columns = ["order_id", "customer_id", "product_id", "quantity"]
    expect(
        quality.check_not_null,
        [
            *(("staging_orders", column, 0, 0, True) for column in order_columns),
            ("staging_reviews", "product_id", 2, 2, False),
            ("staging_reviews", "review", 2, 0, True),
            ("staging_shipment_deliveries", "shipment_id", 0, 0, True),
            ("staging_shipment_deliveries", "order_id", 0, 0, True),
            ("fact_orders", "order_id", 2, 0, True),
            ("fact_orders", "order_date", 2, 2, False),
            ("dim_products", "product_name", 0, 0, True),
            ("dim_dates", "working_day", 5, 1, False),
        ],
        staging_reviews=[(1, None, ""), (2, None, "NA")],
        fact_orders=[order(1, None)] * 2,
        dim_dates=NEW_YEAR_CALENDAR,
    )


def test_check_unique_keys(expect):
    expect(
        quality.check_unique_keys,
        [
            ("fact_orders", 1, 2, 1),
            ("fact_shipment_deliveries", 7, 3, 2),
            ("dim_products", 3, 2, 2),
        ],
        fact_orders=[priced_order(None, nan), priced_order(None, nan), order(2, None)],
        fact_shipment_deliveries=[
            shipment(7, 1),
            shipment(7, 1),
            shipment(7, 1, "2021-01-01"),
        ],
        dim_products=[(3, ""), (3, None), (4, "")],
        staging_reviews=[(1, 1, "5"), (2, 1, "5")],
    )


def test_check_references(expect):
    orphan_order = order(3, "2021-01-06", product_id=2)
    expect(
        quality.check_references,
        [
            ("order_product", "2", 2),
            ("order_day", "2021-01-06", 2),
            ("review_product", "-3", 1),
            ("shipment_order", "9", 1),
        ],
        fact_orders=[
            order(1, "2021-01-05 23:00"),
            order(2, None),
            orphan_order,
            orphan_order,
        ],
        fact_reviews=[(1, 5), (-3, 5)],
        fact_shipment_deliveries=[shipment(1, 3), shipment(2, 9)],
        dim_products=[(1, None), (1, None)],
        dim_dates=NEW_YEAR_CALENDAR,
    )


def test_check_shipment_dates(expect):
    expect(
        quality.check_shipment_dates,
        [
            (1, 1, "shipped_before_order", 2),
            (1, 1, "delivered_before_shipped", 2),
            (3, 9, "delivered_unshipped", 1),
        ],
        fact_orders=[
            order(1, order_date)
            for order_date in ("2021-01-01", "2021-01-05 18:00", None)
        ],
        fact_shipment_deliveries=[
            *[shipment(1, 1, "2021-01-04", "2021-01-03")] * 2,
            shipment(2, 1, "2021-01-05 09:00", "2021-01-05 08:00"),
            shipment(3, 9, None, "2021-01-01"),
        ],
    )


def test_check_order_volume(expect):
    daily_counts = {
        str(day("2023-01-02") + timedelta(offset)): 40 for offset in range(63)
    }
    holiday_counts = {"2023-01-09": 120, "2023-01-24": 120, "2023-02-08": 240}
    not_in_calendar = {"2023-02-02": 80, "2023-02-17": 0}
    daily_counts |= holiday_counts | not_in_calendar | {"2023-02-04": 60}
    expect(
        quality.check_order_volume,
        [
            (day("2023-02-02"), False, 80, 40.0),
            (day("2023-02-08"), True, 240, 120.0),
            (day("2023-02-17"), False, 0, 40.0),
        ],
        fact_orders=[
            order(1, order_date)
            for order_date, count in daily_counts.items()
            for _ in range(count)
        ],
        dim_dates=[
            calendar_day(d, d not in holiday_counts)
            for d in daily_counts
            if d not in not_in_calendar
        ],
    )


def test_dedupe_fact_orders(expect):
    midnight_order = order(2, "2021-01-01")
    morning_order = order(2, "2021-01-01 09:00")
    expect(
        quality.dedupe_fact_orders,
        [
            (*priced_order(None, nan), 3, False),
            (*midnight_order, 2, True),
            (*morning_order, 1, True),
        ],
        fact_orders=[
            *[priced_order(None, nan)] * 3,
            midnight_order,
            morning_order,
            midnight_order,
        ],
    )


def test_latest_shipment_state(expect):
    delivered = shipment(1, 1, None, "2021-01-02")
    last_shipped = shipment(2, 1, "2021-01-01 10:00")
    expect(
        quality.latest_shipment_state,
        [(*delivered, 2), (*last_shipped, 2), (*shipment(3, 8), 3)],
        fact_shipment_deliveries=[
            *(
                delivered,
                shipment(1, 2, "2021-01-09"),
                last_shipped,
                shipment(2, 2, "2021-01-01"),
            ),
            *(shipment(3, 7), shipment(3, 8), shipment(3, 8)),
        ],
    )


def test_unshipped_order_worklist(expect):
    expect(
        shipments.unshipped_order_worklist,
        [(1, day("2022-08-21"), 15, 2), (2, day("2022-08-01"), 35, 0)],
        fact_orders=[
            *(
                order(1, order_date)
                for order_date in ("2022-08-21 23:00", "2022-09-01", None)
            ),
            *map(order, [2, 3, 4, 5], ["2022-08-01", "2022-08-22", None, "2022-08-01"]),
        ],
        fact_shipment_deliveries=[
            *(shipment(1, 1), shipment(1, 1), shipment(2, 1)),
            *(shipment(3, 5), shipment(4, 5, None, "2099-12-31")),
        ],
    )


def test_open_shipment_backlog(expect):
    start_date = day("2021-01-01")
    end_date = day("2021-01-04")
    expect(
        lambda spark, source: shipments.open_shipment_backlog(
            spark, source, start_date, end_date
        ),
        [
            (start_date, 1, 0),
            (day("2021-01-02"), 3, 0),
            (day("2021-01-03"), 1, 2),
            (end_date, 1, 0),
        ],
        fact_orders=[
            order(1, "2019-01-01"),
            *[order(2, "2021-01-02 23:00")] * 2,
            order(3, None),
        ],
        fact_shipment_deliveries=[
            *(
                shipment(1, 1),
                shipment(2, 2, "2021-01-03", "2021-01-04"),
                shipment(3, 3),
            ),
            shipment(4, 2, "2021-01-03", "2021-01-01"),
        ],
    )


def test_working_day_dispatch_delay(expect):
    shipment_dates = ["2021-01-01", "2021-01-07", "2021-01-10", "2020-12-31", None]
    expect(
        shipments.working_day_dispatch_delay,
        [(day("2021-01-01"), 4, (0 + 3 + 6 + 6) / 4, 2, 1)],
        fact_orders=[order(1, "2021-01-01 12:00")],
        fact_shipment_deliveries=[
            *(shipment(1, 1, shipment_date) for shipment_date in shipment_dates),
            shipment(2, 1, "2021-01-10", "2021-01-11"),
        ],
        dim_dates=[
            *NEW_YEAR_CALENDAR,
            *(
                calendar_day(f"2021-01-{day_of_month:02}")
                for day_of_month in range(7, 12)
            ),
        ],
    )


def test_shipment_performance_rollup(expect):
    expect(
        shipments.shipment_performance_rollup,
        [
            ("month", "2021-01", 2, 1, 50.0, 50.0, 2.5),
            ("month", "2021-02", 1, 0, 0.0, 100.0, 5.0),
            ("month", "2022-01", 1, 0, 0.0, 100.0, None),
            ("year", "2021", 3, 1, 33.33, 66.67, 5.0),
            ("year", "2022", 1, 0, 0.0, 100.0, None),
            ("all", "all", 4, 1, 25.0, 75.0, 5.0),
        ],
        fact_orders=[
            *map(order, range(4), ["2021-01-10", "2021-02-01", "2022-01-01", None])
        ],
        fact_shipment_deliveries=[
            *(shipment(1, 0, "2021-01-09"), shipment(2, 0, "2021-01-16")),
            *(
                shipment(3, 1, "2021-02-06"),
                shipment(4, 2),
                shipment(5, 3, "2021-01-01"),
            ),
        ],
    )


def test_delivery_time_curve(expect):
    expect(
        shipments.delivery_time_curve,
        [(0, 5, 1, 0, 0.2), (1, 4, 0, 1, 0.2), (4, 3, 2, 1, 1 - 0.8 / 3)],
        fact_shipment_deliveries=[
            shipment(1, 1, "2022-09-05 10:00", "2022-09-05 09:00"),
            shipment(2, 1, "2022-09-04", "2022-09-06"),
            *[shipment(3, 1, "2022-09-01", "2022-09-05")] * 2,
            shipment(4, 1, "2022-09-01"),
            *(shipment(5, 1, "2022-09-06"), shipment(6, 1, "2022-09-02", "2022-09-01")),
        ],
    )
