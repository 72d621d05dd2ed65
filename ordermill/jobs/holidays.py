"""Jobs that maintain the date dimension and report holiday and daily order patterns."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ordermill.plans import calendar, holidays
from ordermill.schemas import DIM_DATES
from ordermill.sources.tables import Inputs, Source
from ordermill.storage.scratch import create_local_df
from ordermill.storage.warehouse import Warehouse


def extend_dim_dates(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    first_day: date = date(2020, 1, 1),
    last_day: date = date(2030, 12, 31),
    yearly_holidays: Sequence[str] = calendar.YEARLY_HOLIDAYS,
    from_nothing: bool = False,
) -> DataFrame:
    """Extend the date dimension to cover a date range, preserving existing rows.

    Holidays use ``MM-dd`` format. With ``from_nothing``, no existing table is required or read.
    """
    if from_nothing:
        existing_df = create_local_df(spark, [], DIM_DATES.schema)
    else:
        existing_df = Inputs(spark, source).dates
    extended_df = calendar.extend_calendar(
        existing_df, first_day, last_day, yearly_holidays
    )
    return Warehouse(spark, output).save(DIM_DATES.name, extended_df)


def holiday_orders_by_year(spark: SparkSession, source: Source) -> DataFrame:
    """Count public holiday orders for each year in the date dimension, pivoted by month."""
    inputs = Inputs(spark, source)
    return holidays.holidays_by_year(inputs.orders, inputs.dates)


def holiday_order_lift(
    spark: SparkSession, source: Source, baseline_days: int = 14
) -> DataFrame:
    """Compare each public holiday's orders with a baseline of the surrounding working days."""
    inputs = Inputs(spark, source)
    return holidays.holiday_lift(inputs.orders, inputs.dates, baseline_days)


def product_holiday_demand(spark: SparkSession, source: Source) -> DataFrame:
    """Break down each product's orders by day type: working day, public holiday or weekend."""
    inputs = Inputs(spark, source)
    return holidays.demand_by_kind_of_day(inputs.orders, inputs.dates)


def daily_order_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate orders, customers and revenue per calendar day, with a 7-day moving average."""
    inputs = Inputs(spark, source)
    return holidays.daily_trend(inputs.orders, inputs.dates)
