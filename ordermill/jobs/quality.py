"""Data quality checks for constraints that the tables don't enforce, and deduplication jobs."""

from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.concurrency import map_concurrently
from ordermill.operators import constraints
from ordermill.operators.joins import union_all
from ordermill.plans import quality
from ordermill.plans.holidays import unusual_days
from ordermill.schemas import (
    BEST_PERFORMING_PRODUCT,
    FACT_ORDERS,
    INT_RANGE,
    PROVENANCE,
    STAGING_SHIPMENTS,
    STORED_TABLES,
    Limit,
)
from ordermill.sources.tables import Inputs, Source
from ordermill.storage.warehouse import Warehouse

REQUIRED_COLUMNS = {
    "staging_orders": ("order_id", "customer_id", "product_id", "quantity"),
    "staging_reviews": ("product_id", "review"),
    "staging_shipment_deliveries": ("shipment_id", "order_id"),
    "fact_orders": ("order_id", "order_date"),
    "dim_products": ("product_name",),
    "dim_dates": ("working_day",),
}

PRIMARY_KEYS = {
    "fact_orders": "order_id",
    "fact_shipment_deliveries": "shipment_id",
    "dim_products": "product_id",
    "staging_reviews": "review_id",
}

COLUMN_LIMITS = {
    "dim_products": BEST_PERFORMING_PRODUCT.limits,
    "staging_shipment_deliveries": STAGING_SHIPMENTS.limits,
    "staging_orders": {"product_id": INT_RANGE},
    "fact_reviews": {"review": Limit(1, 5)},
    "dim_dates": {"day_of_the_week_num": Limit(1, 7)},
}


def _run_table_checks(
    inputs: Inputs, check: Callable, rules: Mapping[str, object]
) -> DataFrame:
    """Run ``check(df, rule)`` on each table and union the results, tagged with ``table_name``."""

    def check_table(name: str) -> DataFrame:
        results = check(inputs.read(STORED_TABLES[name]), rules[name])
        return results.select(F.lit(name).alias("table_name"), "*")

    return union_all(map_concurrently(inputs.spark, check_table, rules))


def check_not_null(
    spark: SparkSession,
    source: Source,
    required: Mapping[str, Sequence[str]] = REQUIRED_COLUMNS,
) -> DataFrame:
    """Count the nulls in each required column, in one pass per table."""
    return _run_table_checks(Inputs(spark, source), constraints.null_counts, required)


def check_unique_keys(
    spark: SparkSession, source: Source, keys: Mapping[str, str] = PRIMARY_KEYS
) -> DataFrame:
    """List duplicate keys, distinguishing exact duplicates (one variant) from conflicting rows."""
    return _run_table_checks(Inputs(spark, source), constraints.repeated_keys, keys)


def check_column_limits(
    spark: SparkSession,
    source: Source,
    limits: Mapping[str, Mapping[str, Limit]] = COLUMN_LIMITS,
) -> DataFrame:
    """Count values that violate a target column's length or range limits and would fail a write."""
    return _run_table_checks(
        Inputs(spark, source), constraints.limit_violations, limits
    )


def check_references(spark: SparkSession, source: Source) -> DataFrame:
    """List orphan foreign keys: products, orders and dates that facts reference but don't exist.

    The report joins silently drop such rows.
    """
    return quality.find_orphan_keys(*Inputs(spark, source).shop)


def check_order_amounts(
    spark: SparkSession, source: Source, tolerance: float = 0.005
) -> DataFrame:
    """List orders whose price, quantity and total are missing or inconsistent."""
    return quality.find_invalid_amounts(Inputs(spark, source).orders, tolerance)


def check_shipment_dates(spark: SparkSession, source: Source) -> DataFrame:
    """List shipments with out-of-order dates, which distort the late and early shipment rates."""
    inputs = Inputs(spark, source)
    return quality.find_date_order_violations(inputs.orders, inputs.shipments)


def check_order_volume(
    spark: SparkSession, source: Source, last_day: date = date.max, factor: float = 1.5
) -> DataFrame:
    """List days with anomalous order volume, which can indicate a duplicate or missing file."""
    inputs = Inputs(spark, source)
    return unusual_days(inputs.orders, inputs.dates, last_day, factor)


def dedupe_fact_orders(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the order fact table without exact duplicates, flagging ids with conflicting rows.

    All conflicting rows are kept, because the table may not record which is the latest. Orders that
    were loaded or merged into the output keep their version columns so that those jobs can resume.
    They are never overwritten with orders from another source.
    """
    orders = Inputs(spark, source).orders
    table = Warehouse(spark, output).table(FACT_ORDERS.name)
    version_columns = [
        name for name in PROVENANCE.names if table.exists and name in table.schema.names
    ]
    if version_columns:
        existing_orders = table.read().select(*FACT_ORDERS.columns, *version_columns)
        if set(existing_orders.inputFiles()) != set(orders.inputFiles()):
            raise ValueError(
                f"{table.location} has its own orders; list it first as the source"
            )
        orders = existing_orders
    table.replace(quality.deduplicate_orders(orders, version_columns), table.progress)
    return table.read().drop(*version_columns)


def latest_shipment_state(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate the shipment facts, keeping each shipment's most advanced state."""
    return quality.get_latest_shipments(Inputs(spark, source).shipments)
