"""Shipment-level predictions from product history and context features.

Both models are fitted in two steps. A product's baseline (``level``) is its own mean, shrunk towards
the global mean if it has few shipments. Each combination of context features then gets a correction
that calibrates the baselines to its observed total. Fitting uses only aggregates, so it scales to
any number of products, takes one pass over the fact tables and is deterministic.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.days import (
    IN_TRANSIT_SINCE,
    ORDER_DAY,
    SHIPMENT_DAY,
    is_before,
    is_late,
)
from ordermill.operators.joins import lookup_join, skew_join, weighted_join
from ordermill.plans.calendar import join_on_calendar_date
from ordermill.plans.pairs import hot_orders
from ordermill.settings import BusinessRules
from ordermill.storage.scratch import materialize_small, materialize

# Negative transit times and times above this limit are treated as data entry errors.
MAX_TRANSIT_DAYS = 60

# Prior strength: the shipment count at which a product's mean and the global mean weigh equally.
# Late shipments are rare, so one shipment is far less informative about lateness than transit time.
LATE_PRIOR_SHIPMENTS = 15
TRANSIT_PRIOR_SHIPMENTS = 2

# Power-of-two buckets: 1, 2, 3-4, 5-8, 9-16 and over 16. Invalid quantities go in bucket 0.
_QUANTITY_BAND = (
    "if(quantity > 0, least(ceil(log2(quantity)), 5) + 1, 0) as quantity_band"
)
_IS_DAY_OFF = "coalesce(not working_day, false) as is_day_off"


@dataclass(frozen=True)
class _Model:
    """A baseline ``level`` per product, and ``observed`` and ``expected`` sums per context."""

    overall: float
    levels: DataFrame
    most_products: int
    circumstances: Sequence[str]
    sums: DataFrame

    def with_level(self, orders: DataFrame) -> DataFrame:
        joined = lookup_join(orders, self.levels, "product_id", self.most_products)
        return joined.fillna(self.overall, ["level"])

    def with_sums(self, df: DataFrame) -> DataFrame:
        """Add the per-context sums with a broadcast join, as they have at most a few dozen rows."""
        joined = df.join(F.broadcast(self.sums), list(self.circumstances), "left")
        return joined.fillna(0, ["observed", "expected", "examples"])


def _fit(
    examples: DataFrame, target: str, context_cols: Sequence[str], prior_strength: int
) -> _Model:
    group_stats = materialize(
        examples.groupBy("product_id", *context_cols).agg(
            F.expr("sum(weight) as examples"),
            F.expr(f"sum(weight * {target}) as observed"),
        )
    )
    mean_sql = "coalesce(sum(observed) / sum(examples), 0D)"
    global_mean, group_count = group_stats.selectExpr(mean_sql, "count(*)").first()
    smoothed_mean = (F.sum("observed") + prior_strength * global_mean) / (
        F.sum("examples") + prior_strength
    )
    baselines = group_stats.groupBy("product_id").agg(smoothed_mean.alias("level"))
    context_sums = (
        group_stats.join(baselines, "product_id")
        .groupBy(*context_cols)
        .agg(
            F.expr("sum(examples) as examples"),
            F.expr("sum(observed) as observed"),
            F.expr("sum(examples * level) as expected"),
        )
    )
    return _Model(
        global_mean,
        baselines,
        group_count,
        context_cols,
        materialize_small(context_sums),
    )


def predict_late_risk(
    orders: DataFrame,
    shipments: DataFrame,
    dates: DataFrame,
    start_date: date,
    rules: BusinessRules,
) -> DataFrame:
    """Predict the late ``risk`` of each order-shipment pair ordered on or after ``start_date``.

    Uses only features known at order time. The context is the order's quantity band and whether
    it was placed on a non-working day.
    """

    def extract_features(df: DataFrame) -> DataFrame:
        features_df = df.selectExpr("order_id", "product_id", ORDER_DAY, _QUANTITY_BAND)
        return join_on_calendar_date(features_df, dates, "order_day").selectExpr(
            *features_df.columns, _IS_DAY_OFF
        )

    is_train = is_before("order_date", start_date)
    hot_keys = hot_orders(orders, shipments)
    shipment_transit = shipments.selectExpr("shipment_id", "order_id", IN_TRANSIT_SINCE)
    train_orders = extract_features(orders.filter(is_train))
    train_df = weighted_join(
        train_orders, shipment_transit.drop("shipment_id"), "order_id", hot_keys
    )
    model = _fit(
        train_df.withColumn("is_late", is_late(rules)),
        "int(is_late)",
        ["quantity_band", "is_day_off"],
        LATE_PRIOR_SHIPMENTS,
    )
    # The correction scales the odds, which keeps the risk below 1.
    scored_orders = (
        model.with_sums(model.with_level(extract_features(orders.filter(~is_train))))
        .withColumn("raised", F.expr("level * (observed + 20) / (expected + 20)"))
        .selectExpr(
            "order_id",
            "product_id",
            "order_day",
            "raised / (raised + 1 - level) as risk",
        )
    )
    return skew_join(scored_orders, shipment_transit, "order_id", hot=hot_keys).select(
        "shipment_id", "order_id", "product_id", is_late(rules).alias("is_late"), "risk"
    )


def predict_transit_days(
    orders: DataFrame, shipments: DataFrame, dates: DataFrame, start_date: date
) -> DataFrame:
    """Return ``predicted_days`` for each order-shipment pair dispatched on or after ``start_date``.

    Includes undelivered shipments. The context is the dispatch weekday and whether it was a
    non-working day.
    """

    def extract_features(df: DataFrame) -> DataFrame:
        transit_df = df.selectExpr(
            "*", SHIPMENT_DAY, "datediff(delivery_date, shipment_date) as days"
        )
        return join_on_calendar_date(transit_df, dates, "shipment_day").selectExpr(
            "shipment_id",
            "order_id",
            f"if(days between 0 and {MAX_TRANSIT_DAYS}, days, null) as actual_days",
            "weekday(shipment_day) as weekday",
            _IS_DAY_OFF,
        )

    hot_keys = hot_orders(orders, shipments)
    is_train = is_before("shipment_date", start_date)
    order_products = orders.select("order_id", "product_id")
    train_shipments = extract_features(shipments.filter(is_train)).filter(
        "actual_days is not null"
    )
    model = _fit(
        weighted_join(
            order_products, train_shipments.drop("shipment_id"), "order_id", hot_keys
        ),
        "actual_days",
        ["weekday", "is_day_off"],
        TRANSIT_PRIOR_SHIPMENTS,
    )
    corrections = model.with_sums(
        extract_features(shipments.filter(~is_train))
    ).selectExpr(
        "shipment_id",
        "order_id",
        "actual_days",
        "(observed - expected) / (examples + 50) as shift",
    )
    return skew_join(
        model.with_level(order_products), corrections, "order_id", hot=hot_keys
    ).selectExpr(
        "shipment_id",
        "order_id",
        "product_id",
        "actual_days",
        f"least(greatest(level + shift, 0D), {MAX_TRANSIT_DAYS}D) as predicted_days",
    )
