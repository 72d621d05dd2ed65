"""Jobs for approximate aggregations, statistical models and predictions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ordermill.models import (
    delay_effects,
    forecast,
    late_shares,
    segments,
    shipment_scores,
)
from ordermill.plans import sketches
from ordermill.plans.pairs import count_late_shipments_by_product
from ordermill.plans.products import ratings
from ordermill.settings import DEFAULT_RULES, BusinessRules
from ordermill.sources.tables import Inputs, Source

# Training cutoff: models train on earlier dates and predict from this date onward.
FIRST_PREDICTED_DAY = date(2022, 1, 1)


def approx_most_reviewed_products(
    spark: SparkSession, source: Source, share: float = 0.01
) -> DataFrame:
    """Find products with at least a given share of all reviews, using a frequent-items sketch."""
    return sketches.find_frequent_products(Inputs(spark, source).reviews, share)


def approx_distinct_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct customer counts by month, year and overall, for all days and holidays."""
    inputs = Inputs(spark, source)
    return sketches.estimate_distinct_customers(inputs.orders, inputs.dates)


def approx_lead_time_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate median and tail quantiles of dispatch and delivery lead time (days) per product."""
    inputs = Inputs(spark, source)
    return sketches.compute_lead_time_quantiles(inputs.orders, inputs.shipments)


def dispatch_delay_effects(spark: SparkSession, source: Source) -> DataFrame:
    """Fit an additive model of dispatch delay to separate product and order-date effects."""
    inputs = Inputs(spark, source)
    return delay_effects.fit(inputs.orders, inputs.shipments)


def smoothed_late_shares(
    spark: SparkSession, source: Source, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Estimate each product's late-shipment rate, smoothed to account for small sample sizes."""
    inputs = Inputs(spark, source)
    return late_shares.smooth_late_shares(
        count_late_shipments_by_product(inputs.orders, inputs.shipments, rules)
    )


def late_shipment_risk(
    spark: SparkSession,
    source: Source,
    first_day: date = FIRST_PREDICTED_DAY,
    rules: BusinessRules = DEFAULT_RULES,
) -> DataFrame:
    """Score late-shipment risk for orders from ``first_day`` onward, training on earlier orders."""
    inputs = Inputs(spark, source)
    return shipment_scores.predict_late_risk(
        inputs.orders, inputs.shipments, inputs.dates, first_day, rules
    )


def transit_time_estimate(
    spark: SparkSession, source: Source, first_day: date = FIRST_PREDICTED_DAY
) -> DataFrame:
    """Train a transit time model and apply it to shipments dispatched from ``first_day`` onward."""
    inputs = Inputs(spark, source)
    return shipment_scores.predict_transit_days(
        inputs.orders, inputs.shipments, inputs.dates, first_day
    )


def daily_order_forecast(
    spark: SparkSession,
    source: Source,
    first_day: date = FIRST_PREDICTED_DAY,
    last_day: date = date(2022, 6, 30),
    weekly_only: bool = False,
) -> DataFrame:
    """Forecast daily orders from trend, weekday, seasonality and holidays, alongside actuals.

    With under a year of training data, set ``weekly_only`` to omit trend and yearly seasonality.
    """
    inputs = Inputs(spark, source)
    return forecast.forecast_daily_orders(
        inputs.orders, inputs.dates, first_day, last_day, weekly_only
    )


def product_segments(
    spark: SparkSession,
    source: Source,
    count: int = 5,
    rules: BusinessRules = DEFAULT_RULES,
) -> DataFrame:
    """Segment products by rating, lateness and volume to find top-rated, slow and weak ones."""
    inputs = Inputs(spark, source)
    late_counts_df = count_late_shipments_by_product(
        inputs.orders, inputs.shipments, rules
    )
    return segments.segment_products(ratings(inputs.reviews), late_counts_df, count)
