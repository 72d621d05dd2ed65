"""Expressions for dates, holidays and late shipments. Reports always ignore the time of day."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermill.settings import BusinessRules

ORDER_DAY = "cast(order_date as date) as order_day"
SHIPMENT_DAY = "cast(shipment_date as date) as shipment_day"
DELIVERY_DAY = "cast(delivery_date as date) as delivery_day"

# Dispatch date of an in-transit shipment, otherwise null. Only in-transit shipments can be late.
IN_TRANSIT_SINCE = (
    "if(delivery_date is null, date(shipment_date), null) as in_transit_since"
)


def is_public_holiday() -> Column:
    """Check whether a calendar row is a non-working weekday (Mon-Fri); false if unknown."""
    return F.expr(
        "coalesce(day_of_the_week_num between 1 and 5 and not working_day, false)"
    )


def is_late(rules: BusinessRules) -> Column:
    """Check whether ``in_transit_since`` is at least ``late_after_days`` after ``order_day``.

    Evaluates to false if either date is null.
    """
    return F.expr(
        f"coalesce(datediff(in_transit_since, order_day) >= {rules.late_after_days:d}, false)"
    )


def iso_weekday(date_expr: str) -> Column:
    """Return the ISO weekday number (Monday = 1, Sunday = 7)."""
    return F.expr(f"weekday({date_expr}) + 1")


def is_before(timestamp_col: str, cutoff_date: date) -> Column:
    """Check whether a timestamp precedes a date. Avoids a date cast to allow predicate pushdown."""
    return F.expr(f"{timestamp_col} < timestamp_ntz'{cutoff_date.isoformat()}'")
