"""Aggregations that use small, mergeable sketches instead of one row per product or customer."""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.days import DELIVERY_DAY, ORDER_DAY, SHIPMENT_DAY
from ordermill.operators.joins import (
    HotKeys,
    null_safe_isin,
    get_shuffle_partitions,
    weighted_join,
)
from ordermill.plans.calendar import explode_periods, with_holiday_flag
from ordermill.plans.pairs import filter_dated_orders, hot_orders
from ordermill.storage.scratch import materialize_small

# 2^14 registers use 8 KB and give a standard error of 0.8%.
HLL_PRECISION = 14

_STAGE_UNPIVOT_EXPR = (
    "stack(2, 'dispatch', shipment_day, 'delivery', delivery_day) as (stage, day)"
)
_GROUP_COLUMNS = ["product_id", "stage"]

SKETCH_GROUPS = 1_000

LEAD_TIME_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def find_frequent_products(reviews: DataFrame, support: float) -> DataFrame:
    """Find all products with at least a ``support`` fraction of the reviews, in a single pass.

    Products below half of ``support`` are never returned. The frequent-items sketch has an error of
    at most a tenth of ``support``, so a threshold of ``0.75 * support`` safely separates the two
    sets. Per-task sketches are merged in two stages.
    """
    top_k = int(2 / support) + 1
    max_items_tracked = int(40 / support) + 1
    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {top_k}) as top"
    return (
        reviews.withColumn("group", F.spark_partition_id() % SKETCH_GROUPS)
        .groupBy("group")
        .agg(
            F.expr(
                f"approx_top_k_accumulate(product_id, {max_items_tracked}) as sketch"
            ),
            F.expr("count(*) as reviews"),
        )
        .groupBy(F.lit("all"))
        .agg(F.expr(top_k_expr), F.expr("sum(reviews) as total_reviews"))
        .selectExpr("inline(top) as (product_id, approx_reviews)", "total_reviews")
        .filter(F.col("approx_reviews") >= F.col("total_reviews") * (0.75 * support))
    )


def estimate_distinct_customers(orders: DataFrame, dates: DataFrame) -> DataFrame:
    """Estimate distinct customers by month, year and overall from monthly HyperLogLog sketches."""
    flagged_orders = with_holiday_flag(
        filter_dated_orders(orders).selectExpr("customer_id", ORDER_DAY),
        dates,
        "order_day",
    )
    monthly_sketches = flagged_orders.groupBy(
        F.expr("trunc(order_day, 'month') as month")
    ).agg(
        F.expr("count(*) as order_count"),
        F.hll_sketch_agg("customer_id", HLL_PRECISION).alias("customers"),
        F.hll_sketch_agg(
            F.expr("if(is_public_holiday, customer_id, null)"), HLL_PRECISION
        ).alias("holiday_customers"),
    )

    def estimate_cardinality(sketch_column: str) -> Column:
        # The estimate of an unmerged sketch depends on insertion order. Merging the sketch with
        # itself keeps only the registers, so the result doesn't depend on partitioning.
        merged = F.hll_union_agg(sketch_column)
        return F.hll_sketch_estimate(F.hll_union(merged, merged)).alias(
            f"approx_{sketch_column}"
        )

    return (
        explode_periods(monthly_sketches, "month")
        .groupBy("grain", "period")
        .agg(
            F.expr("sum(order_count) as order_count"),
            estimate_cardinality("customers"),
            estimate_cardinality("holiday_customers"),
        )
    )


def compute_lead_time_quantiles(
    orders: DataFrame,
    shipments: DataFrame,
    quantiles: Mapping[str, float] = LEAD_TIME_QUANTILES,
) -> DataFrame:
    """Compute per-product quantiles of the days from order to dispatch and to delivery.

    Lead times are whole days, so a count per value is smaller than a quantile sketch. It also
    supports map-side aggregation and gives exact results.
    """
    order_days = filter_dated_orders(orders).selectExpr(
        "order_id", "product_id", ORDER_DAY
    )
    shipment_days = shipments.selectExpr("order_id", SHIPMENT_DAY, DELIVERY_DAY)
    hot_keys = hot_orders(order_days, shipment_days)
    is_hot = null_safe_isin("order_id", hot_keys.all)
    join_hot_keys = hot_keys if hot_keys.repeats_everywhere else HotKeys()
    lead_time_counts = (
        weighted_join(
            order_days.filter(~is_hot),
            shipment_days.filter(~is_hot),
            "order_id",
            join_hot_keys,
        )
        .selectExpr("*", _STAGE_UNPIVOT_EXPR)
        .filter("day is not null")
        .groupBy("product_id", "stage", F.datediff("day", "order_day").alias("days"))
        .agg(F.expr("sum(weight) as weight"))
    )
    if hot_keys.all:
        return _compute_quantiles_with_hot_keys(
            lead_time_counts,
            order_days.filter(is_hot),
            shipment_days.filter(is_hot),
            quantiles,
        )
    group_window = Window.partitionBy(_GROUP_COLUMNS)
    return (
        lead_time_counts.withColumns(
            {
                "up_to": F.sum("weight").over(group_window.orderBy("days")),
                "value_count": F.sum("weight").over(group_window),
            }
        )
        .groupBy("product_id", "stage", "value_count")
        .agg(
            *(
                F.expr(
                    f"min(if(up_to >= {probability} * value_count, days, null)) as {name}"
                )
                for name, probability in quantiles.items()
            )
        )
    )


def _compute_quantiles_with_hot_keys(
    lead_time_counts: DataFrame,
    order_days: DataFrame,
    shipment_days: DataFrame,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute quantiles over ``lead_time_counts`` and the hot orders, avoiding the skewed join.

    Each hot order has a histogram of order days per product and a histogram of event days per
    stage. Together they give the number of order-shipment pairs at or below any lead time, so
    quantiles can be found by binary search without materializing the pairs. A product's
    ``lead_time_counts`` are treated as one more pair of histograms, with an order day of 0.
    """

    def build_day_histograms(
        df: DataFrame, group_columns: list[str], date_column: str
    ) -> DataFrame:
        daily_counts = df.groupBy(
            *group_columns, F.unix_date(date_column).alias("days")
        ).agg(F.expr("count(*) weight"))
        return _build_histograms(daily_counts, group_columns)

    stage_days = shipment_days.selectExpr("order_id", _STAGE_UNPIVOT_EXPR).filter(
        "day is not null"
    )
    # Small enough to collect: two rows per hot order, each with at most one entry per day.
    stage_days = materialize_small(
        build_day_histograms(stage_days, ["order_id", "stage"], "day")
    )
    stage_histograms = {
        (row.order_id, row.stage): np.array(row.histogram)
        for row in stage_days.collect()
    }
    probabilities = np.array(list(quantiles.values()))

    def search_quantiles(stage: str, entries: list[dict]) -> list[int]:
        histogram_pairs = []
        for entry in entries:
            product_hist = np.array(entry["histogram"])
            stage_hist = stage_histograms.get((entry["order_id"], stage))
            start_hist, end_hist = (
                (np.array([[0], [1]]), product_hist)
                if stage_hist is None
                else (product_hist, stage_hist)
            )
            histogram_pairs.append(
                (
                    *start_hist,
                    end_hist[0],
                    np.concatenate([[0], np.cumsum(end_hist[1])]),
                )
            )

        def count_pairs_up_to(lead_times: np.ndarray) -> np.ndarray:
            return sum(
                cumulative_counts[
                    end_days.searchsorted(
                        lead_times[:, None] + start_days, side="right"
                    )
                ]
                @ weights
                for start_days, weights, end_days, cumulative_counts in histogram_pairs
            )

        lead_time_bounds = [
            end_days[[0, -1]] - start_days[[-1, 0]]
            for start_days, _, end_days, _ in histogram_pairs
        ]
        low = np.full(len(probabilities), np.min(lead_time_bounds))
        high = np.full(len(probabilities), np.max(lead_time_bounds))
        (total_pairs,) = count_pairs_up_to(high[:1])
        while (low < high).any():
            middle = (low + high) // 2
            reaches_quantile = count_pairs_up_to(middle) / total_pairs >= probabilities
            low = np.where(reaches_quantile, low, middle + 1)
            high = np.where(reaches_quantile, middle, high)
        return [total_pairs, *low.astype(np.int32)]

    def compute_batch_quantiles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = zip(batch["stage"].to_pylist(), batch["parts"], strict=True)
            results = zip(
                *(
                    search_quantiles(stage, entries.as_py())
                    for stage, entries in groups
                ),
                strict=True,
            )
            columns = [batch["product_id"], batch["stage"], *map(np.array, results)]
            yield pa.record_batch(columns, [*_GROUP_COLUMNS, "value_count", *quantiles])

    quantile_ddl = ", ".join(f"{name} int" for name in quantiles)
    return (
        build_day_histograms(order_days, ["order_id", "product_id"], "order_day")
        .join(F.broadcast(stage_days.select("order_id", "stage")), "order_id")
        .unionByName(
            _build_histograms(lead_time_counts, _GROUP_COLUMNS),
            allowMissingColumns=True,
        )
        .repartition(get_shuffle_partitions(lead_time_counts), "product_id")
        .groupBy(_GROUP_COLUMNS)
        .agg(F.expr("collect_list(struct(order_id, histogram)) as parts"))
        .mapInArrow(
            compute_batch_quantiles,
            f"product_id long, stage string, value_count long, {quantile_ddl}",
        )
    )


def _build_histograms(df: DataFrame, group_columns: list[str]) -> DataFrame:
    """Build a histogram per group as two parallel arrays: ascending ``days`` and their ``weight``."""
    sorted_bins = df.groupBy(group_columns).agg(
        F.expr("sort_array(collect_list(struct(days, weight))) as each")
    )
    return sorted_bins.selectExpr(
        *group_columns, "array(each.days, each.weight) as histogram"
    )
