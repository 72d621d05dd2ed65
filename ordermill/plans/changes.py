"""Analyze how change feeds affect the fact tables. A higher ``change_id`` is newer."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.days import ORDER_DAY
from ordermill.functions.measures import weighted_count_if
from ordermill.operators.joins import (
    find_hot_keys,
    null_safe_isin,
    semi_join_keys,
    split_hot_keys,
    union_all,
)
from ordermill.operators.merge import latest_per_key
from ordermill.operators.ordering import with_range_blocks, with_lag_and_lead
from ordermill.plans.pairs import filter_dated_orders


def classify_order_changes(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Classify each order's latest change as insert, update or unchanged.

    A value matches all of an order's stored rows if and only if it equals their min and max, and
    nulls aren't mixed with non-nulls. Comparing against one aggregated row per order is thus enough.
    """
    key = "order_id"
    value_cols = [column for column in orders.columns if column != "order_id"]
    latest_changes = latest_per_key(
        changes.select("change_id", *orders.columns), [key], ["change_id"]
    )
    existing_orders = (
        semi_join_keys(orders, changes, key)
        .groupBy(key)
        .agg(
            F.expr("true as is_stored"),
            *(F.expr(f"min({c}) as stored_{c}") for c in value_cols),
            *(
                F.expr(
                    f"min({c}) <=> max({c}) and count({c}) in (0, count(*)) as uniform_{c}"
                )
                for c in value_cols
            ),
        )
    )
    diff_exprs = ", ".join(
        f"if(is_stored and not (uniform_{c} and stored_{c} <=> {c}), '{c}', null)"
        for c in value_cols
    )
    action_expr = """case when is_stored is null then 'insert'
                     when changed_columns = '' then 'unchanged' else 'update' end as action"""
    return (
        latest_changes.join(existing_orders, key, "left")
        .withColumn("changed_columns", F.expr(f"concat_ws(',', {diff_exprs})"))
        .selectExpr(key, "change_id", action_expr, "changed_columns")
    )


def with_order_month(orders: DataFrame) -> DataFrame:
    """Add ``order_month`` as yyyy-MM, or ``unknown`` for orders without a date."""
    month_expr = "coalesce(date_format(cast(order_date as date), 'yyyy-MM'), 'unknown')"
    return orders.withColumn("order_month", F.expr(month_expr))


def compare_monthly_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the row counts of both snapshots and the total quantity of ``after``, per ``order_month``."""
    return (
        before.selectExpr("order_month", "false as is_after", "0 as quantity")
        .union(after.selectExpr("order_month", "true as is_after", "quantity"))
        .groupBy("order_month")
        .agg(
            F.expr("count_if(not is_after) as rows_before"),
            F.expr("count_if(is_after) as rows_after"),
            F.expr("coalesce(sum(quantity), 0) as quantity_after"),
        )
    )


def build_shipment_history(changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 shipment history by ``change_id``, collapsing consecutive identical states."""
    key, order_col = "shipment_id", "change_id"
    state_expr = "struct(order_id, shipment_date, delivery_date) as state"
    states = changes.selectExpr(key, order_col, state_expr)
    block_col = None
    if hot_keys := find_hot_keys(key, changes).all:
        is_hot = null_safe_isin(key, hot_keys)
        block_col = "block"
        states = with_range_blocks(states, is_hot, order_col, block_col)
        # Deduplicate hot rows: duplicates never start a version, but would all land in one block.
        states = states.filter(~is_hot).union(states.filter(is_hot).distinct())
    version_starts = with_lag_and_lead(
        states, key, order_col, "state", block_col
    ).filter("not state <=> previous")
    return with_lag_and_lead(
        version_starts.select(states.columns), key, order_col, order_col, block_col
    ).selectExpr(
        key,
        "int(position) as version_no",
        "state.*",
        "change_id as from_change_id",
        "following as to_change_id",
        "following is null as is_current",
    )


def audit_shipment_drops(shipments: DataFrame, changes: DataFrame) -> DataFrame:
    """Count each drop's rows by merge outcome, as if the drops were applied in date order.

    At most one change per shipment and drop is applied, so a shipment's window partition has one
    row per drop regardless of its number of changes.
    """
    shipment_window = Window.partitionBy("shipment_id").orderBy("drop_date")
    preceding_window = shipment_window.rowsBetween(Window.unboundedPreceding, -1)
    existing_ids = semi_join_keys(
        shipments.select("shipment_id"), changes, "shipment_id"
    ).distinct()
    drop_stats = union_all(
        df.groupBy("shipment_id", "drop_date").agg(
            F.expr("count(*) as received"),
            F.expr("count(distinct change_id) as changes"),
            F.expr("max(change_id) as newest"),
        )
        for df in split_hot_keys(changes, "shipment_id")
    )
    return (
        drop_stats.withColumn("newest_before", F.max("newest").over(preceding_window))
        .join(existing_ids.withColumn("is_stored", F.lit(True)), "shipment_id", "left")
        .selectExpr(
            "*",
            "newest_before is null or newest > newest_before as is_applied",
            "newest_before is null and is_stored is null as is_new",
        )
        .groupBy("drop_date")
        .agg(
            F.expr("sum(received) as received"),
            F.expr("sum(received - changes) as repeated"),
            F.expr("sum(changes) - count_if(is_applied) as outdated"),
            F.expr("count_if(is_new) as inserted"),
            F.expr("count_if(is_applied and not is_new) as updated"),
        )
    )


def compute_arrival_lags(changes: DataFrame) -> DataFrame:
    """Summarize the days from order date to arrival for each drop's distinct, dated order changes."""
    return (
        filter_dated_orders(changes)
        .groupBy("drop_date", F.expr(ORDER_DAY))
        .agg(F.expr("count(distinct change_id) as changes"))
        .withColumn("lag", F.datediff("drop_date", "order_day"))
        .groupBy("drop_date")
        .agg(
            F.expr("sum(changes) as changes"),
            F.expr("percentile(lag, 0.5, changes) as median_lag_days"),
            F.expr("min(order_day) as earliest_order_day"),
            F.expr("count(*) as order_days"),
            weighted_count_if("order_day < trunc(drop_date, 'month')", "changes").alias(
                "in_past_months"
            ),
        )
    )
