"""Orders joined to their shipments, the basis of every shipment metric.

The fact tables don't enforce unique keys, so a pair is any order row and shipment row with the same
``order_id``. These DataFrames are meant for aggregation: one row may represent many pairs. With
multiple ``days``, each row also has the interval in which its order and shipment are both valid.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.days import (
    DELIVERY_DAY,
    IN_TRANSIT_SINCE,
    ORDER_DAY,
    SHIPMENT_DAY,
    is_late,
)
from ordermill.operators.joins import (
    HotKeys,
    find_hot_keys,
    pre_aggregated_join,
    weighted_join,
)
from ordermill.plans.report_days import UNDATED, ReportDays
from ordermill.settings import BusinessRules


def hot_orders(
    orders: DataFrame, shipments: DataFrame, row_count: int | None = None
) -> HotKeys:
    """Find hot order ids. Pass the result as ``hot`` to avoid repeating the detection in each join."""
    return find_hot_keys("order_id", orders, shipments, row_count)


def pairs(
    orders: DataFrame,
    shipments: DataFrame,
    shipment_exprs: tuple[str, ...] = (SHIPMENT_DAY, DELIVERY_DAY),
    hot: HotKeys | None = None,
    days: ReportDays = UNDATED,
) -> DataFrame:
    """Return ``order_day`` and ``shipment_exprs``, with each row representing ``weight`` pairs."""
    order_rows = orders.selectExpr("order_id", ORDER_DAY, *days.span)
    shipment_rows = shipments.selectExpr(
        "order_id", *shipment_exprs, *days.partner_span
    )
    return days.overlap(weighted_join(order_rows, shipment_rows, "order_id", hot))


def aggregate_pair_amounts(
    orders: DataFrame,
    shipments: DataFrame,
    shipment_expr: str,
    measures: Mapping[str, Column],
    hot: HotKeys | None = None,
    days: ReportDays = UNDATED,
) -> DataFrame:
    """Return ``product_id``, ``order_day`` and measures that sum to the totals over all pairs.

    A measure may reference ``order_day`` and the column selected by ``shipment_expr``.
    """
    order_rows = orders.selectExpr("order_id", "product_id", ORDER_DAY, *days.span)
    shipment_rows = shipments.selectExpr("order_id", shipment_expr, *days.partner_span)
    _, _, *validity_cols = shipment_rows.columns
    return days.overlap(
        pre_aggregated_join(
            order_rows,
            shipment_rows,
            "order_id",
            measures,
            "order_day",
            hot,
            validity_cols,
        )
    )


def count_late_shipments_by_product(
    orders: DataFrame,
    shipments: DataFrame,
    rules: BusinessRules,
    hot: HotKeys | None = None,
    days: ReportDays = UNDATED,
) -> DataFrame:
    """Return ``tt_shipments`` and ``late_shipments`` for each product with an order-shipment pair."""
    measures = {"pairs": F.lit(1), "late": is_late(rules).cast("int")}
    return days.sums(
        aggregate_pair_amounts(
            orders, shipments, IN_TRANSIT_SINCE, measures, hot, days
        ),
        lambda weight: [
            F.expr(f"sum(pairs * {weight}) as tt_shipments"),
            F.expr(f"sum(late * {weight}) as late_shipments"),
        ],
        by=["product_id"],
    )


def filter_dated_orders(orders: DataFrame) -> DataFrame:
    return orders.filter("order_date is not null")
