"""Data quality checks for issues that would distort the reports, and table deduplication."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.days import DELIVERY_DAY, ORDER_DAY, SHIPMENT_DAY
from ordermill.functions.measures import finite_or_null
from ordermill.operators.constraints import find_missing_parents
from ordermill.operators.joins import (
    find_hot_keys,
    skew_join,
    split_hot_keys,
    union_all,
)
from ordermill.operators.merge import latest_per_key


def find_orphan_keys(
    orders: DataFrame,
    reviews: DataFrame,
    shipments: DataFrame,
    products: DataFrame,
    dates: DataFrame,
) -> DataFrame:
    """Return the foreign key values with no parent row, and their row counts, per ``relation``."""
    relations = {
        "order_product": (orders.select("product_id"), products.select("product_id")),
        "review_product": (reviews.select("product_id"), products.select("product_id")),
        "shipment_order": (shipments.select("order_id"), orders.select("order_id")),
        "order_day": (orders.selectExpr(ORDER_DAY), dates.select("calendar_dt")),
    }
    return union_all(
        find_missing_parents(children, parents).selectExpr(f"'{name}' as relation", "*")
        for name, (children, parents) in relations.items()
    )


def find_invalid_amounts(orders: DataFrame, tolerance: float) -> DataFrame:
    """Return the amounts of invalid orders, with the first failed check as ``problem``."""
    problem = (
        F.when(
            F.isnull(finite_or_null("unit_price"))
            | F.isnull(finite_or_null("total_price")),
            "missing_price",
        )
        .when(F.expr("quantity <= 0"), "bad_quantity")
        .when(
            F.expr("abs(total_price - unit_price * quantity)") > tolerance,
            "wrong_total",
        )
    )
    amounts = orders.select("order_id", "unit_price", "quantity", "total_price")
    return amounts.withColumn("problem", problem).filter("problem is not null")


def find_date_order_violations(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Return each shipment's date sequence violations and the number of affected rows.

    A shipment predates some row of its order if and only if it predates the latest one.
    """
    latest_order_dates = orders.groupBy("order_id").agg(
        F.expr("max(cast(order_date as date)) as order_day")
    )
    shipment_dates = shipments.filter(
        "shipment_date is not null or delivery_date is not null"
    ).selectExpr("shipment_id", "order_id", SHIPMENT_DAY, DELIVERY_DAY)
    checks_expr = """stack(3,
        'shipped_before_order', shipment_day < order_day,
        'delivered_before_shipped', delivery_day < shipment_day,
        'delivered_unshipped', shipment_day is null) as (problem, found)"""
    return (
        skew_join(
            shipment_dates,
            latest_order_dates,
            "order_id",
            "left",
            find_hot_keys("order_id", shipment_dates),
        )
        .selectExpr("shipment_id", "order_id", checks_expr)
        .filter("found")
        .groupBy("shipment_id", "order_id", "problem")
        .agg(F.expr("count(*) as row_count"))
    )


def deduplicate_with_counts(
    df: DataFrame, version_cols: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate on all but ``version_cols``, keeping the latest version and a count of ``copies``."""
    dedup_cols = [column for column in df.columns if column not in version_cols]
    count_expr = F.expr("count(*) as copies")
    if version_cols:
        return latest_per_key(df, dedup_cols, version_cols, count_expr)
    return df.groupBy(dedup_cols).agg(count_expr)


def deduplicate_orders(
    orders: DataFrame, version_cols: Sequence[str] = ()
) -> DataFrame:
    """Apply ``deduplicate_with_counts`` and set ``has_conflict`` on ids that still have multiple rows.

    Both steps share one shuffle by id. Hot ids skip that repartition and get their flag from a
    broadcast with one row per hot id.
    """
    key = "order_id"
    non_hot_df, hot_df = (
        deduplicate_with_counts(df, version_cols) for df in split_hot_keys(orders, key)
    )
    non_hot_df = non_hot_df.withColumn(
        "has_conflict", F.count("*").over(Window.partitionBy(key)) > 1
    )
    conflict_flags = hot_df.groupBy(key).agg(F.expr("count(*) > 1 as has_conflict"))
    return non_hot_df.unionByName(hot_df.join(F.broadcast(conflict_flags), key))


def get_latest_shipments(shipments: DataFrame) -> DataFrame:
    """Return the latest row for each shipment, ranked by delivery date and then shipment date."""
    order_cols = ["delivery_date", "shipment_date", "order_id"]
    return latest_per_key(
        shipments, ["shipment_id"], order_cols, F.expr("count(*) as source_rows")
    )
