"""Product performance reports based on reviews, orders and shipments."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.plans import products
from ordermill.schemas import DIM_PRODUCTS, STAR_COLUMNS
from ordermill.settings import DEFAULT_RULES, BusinessRules
from ordermill.sources.tables import Inputs, Source
from ordermill.storage.warehouse import Warehouse

SCORECARD_COLUMNS = [
    "product_id",
    "product_name",
    "num_reviews",
    "tt_review_points",
    *STAR_COLUMNS.values(),
    "most_ordered_day",
    "is_public_holiday",
    "tt_shipments",
    "pct_early_shipments",
    "pct_late_shipments",
]


def product_scorecard(
    spark: SparkSession, source: Source, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the best-product report's metrics for every reviewed product.

    Here ``is_public_holiday`` is true when the day with the most orders is a non-working weekday.
    """
    shop = Inputs(spark, source).shop
    review_totals = products.review_totals(shop.reviews)
    return products.product_figures(review_totals, shop, rules).select(
        SCORECARD_COLUMNS
    )


def best_product_breakdown(
    spark: SparkSession, source: Source, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Return the best-product report's underlying counts, even on days when the report is empty."""
    metrics = products.best_product_figures(Inputs(spark, source).shop, rules)
    count_columns = [
        *products.STAR_COUNTS.values(),
        "early_shipments",
        "late_shipments",
    ]
    return metrics.select(*SCORECARD_COLUMNS, *count_columns, "is_working_day")


def top_reviewed_products(
    spark: SparkSession, source: Source, places: int = 10
) -> DataFrame:
    """Rank the most reviewed products, with their review points and average rating."""
    inputs = Inputs(spark, source)
    return products.leaderboard(inputs.reviews, inputs.products, places)


def monthly_best_products(
    spark: SparkSession, source: Source, places: int = 3
) -> DataFrame:
    """Rank each month's most ordered products, with units, revenue and monthly share."""
    inputs = Inputs(spark, source)
    return products.monthly_leaders(inputs.orders, inputs.products, places)


def late_share_by_rating(
    spark: SparkSession, source: Source, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the late shipment rate per half-star band, to see if low-rated products ship late."""
    inputs = Inputs(spark, source)
    return products.lateness_by_rating(
        inputs.reviews, inputs.orders, inputs.shipments, rules
    )


def conform_dim_products(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write a conformed product dimension with one row and one valid name per product.

    This prevents a missing or overlong name from blocking the best-product report.
    """
    inputs = Inputs(spark, source)
    dim_products = products.conformed_catalogue(
        inputs.products, inputs.orders, inputs.reviews
    )
    return Warehouse(spark, output).save(DIM_PRODUCTS.name, dim_products)
