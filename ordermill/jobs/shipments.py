"""Shipment report drill-downs: order status, backlog, delays and per-customer summaries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ordermill.plans import shipments
from ordermill.settings import DEFAULT_RULES, BusinessRules
from ordermill.sources.tables import Inputs, Source
from ordermill.storage.warehouse import Warehouse


def order_shipment_status(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    rules: BusinessRules = DEFAULT_RULES,
) -> DataFrame:
    """Write a denormalised table of orders and their shipments, with delays and a status.

    Its ``late`` and ``undelivered`` rows are the ones that the daily report counts.
    """
    inputs = Inputs(spark, source)
    status_df = shipments.status_of_each_pair(inputs.orders, inputs.shipments, rules)
    return Warehouse(spark, output).save("order_shipment_status", status_df)


def unshipped_order_worklist(
    spark: SparkSession, source: Source, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """List all overdue orders with no dispatched shipment.

    The daily report counts only orders of one exact age, and only if they have a shipment row.
    """
    inputs = Inputs(spark, source)
    return shipments.waiting_orders(inputs.orders, inputs.shipments, rules)


def open_shipment_backlog(
    spark: SparkSession,
    source: Source,
    first_day: date = date(2020, 1, 1),
    last_day: date = DEFAULT_RULES.as_of,
) -> DataFrame:
    """Count the shipments awaiting dispatch and in transit on each day."""
    inputs = Inputs(spark, source)
    return shipments.backlog(inputs.orders, inputs.shipments, first_day, last_day)


def working_day_dispatch_delay(
    spark: SparkSession, source: Source, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Measure time to dispatch in working days, to show how much delay non-working days cause."""
    inputs = Inputs(spark, source)
    return shipments.working_day_delays(
        inputs.orders, inputs.shipments, inputs.dates, rules
    )


def shipment_performance_rollup(
    spark: SparkSession, source: Source, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Roll up late and early rates and the median time to dispatch by month, year and overall."""
    inputs = Inputs(spark, source)
    return shipments.performance_rollup(inputs.orders, inputs.shipments, rules)


def delivery_time_curve(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_RULES.as_of
) -> DataFrame:
    """Estimate the cumulative share of shipments delivered by days since dispatch.

    Shipments still in transit are right-censored at their elapsed transit time.
    """
    return shipments.delivery_curve(Inputs(spark, source).shipments, as_of)


def customer_delivery_summary(
    spark: SparkSession, source: Source, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Count late and unshipped orders per customer."""
    inputs = Inputs(spark, source)
    return shipments.customer_summary(inputs.orders, inputs.shipments, rules)
