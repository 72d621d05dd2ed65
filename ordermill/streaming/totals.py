"""Streaming aggregations. Spark's state store holds the totals; each batch upserts changed ones.

No watermark is used: orders may arrive arbitrarily late, and the state has only one row per day or
product.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.days import ORDER_DAY
from ordermill.functions.measures import total_revenue
from ordermill.plans.calendar import with_holiday_flag
from ordermill.plans.pairs import filter_dated_orders
from ordermill.plans.products import most_reviewed_first, review_totals, star_shares
from ordermill.schemas import FACT_ORDERS, FACT_REVIEWS, STAR_COLUMNS
from ordermill.settings import DEFAULT_STREAM_OPTIONS, Pace
from ordermill.sources.tables import Inputs, Source, Stream
from ordermill.storage.warehouse import Warehouse
from ordermill.streaming.batches import for_each_batch


def _upsert_streaming_totals(
    totals: Stream,
    key: str,
    table_name: str,
    warehouse: Warehouse,
    pace: Pace,
    after_batch: Callable[[DataFrame], object] | None = None,
) -> DataFrame:
    """Upsert totals by key. If the source was overwritten, recompute them with a new checkpoint."""
    table = warehouse.table(table_name, totals.rows.schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id == 0:
            table.replace(batch_df)
        else:
            table.upsert(batch_df, [key])
        if after_batch:
            after_batch(table.read())

    for_each_batch(
        totals.rows,
        warehouse.checkpoint(f"{table_name}_{totals.generation}"),
        pace,
        write_batch,
    )
    return table.read()


def stream_review_scores(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: Pace = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Maintain review counts, points and star shares per product, and flag the top product.

    After each batch, ``review_scores`` has all products and ``review_leader`` the most reviewed.
    """
    reviews_df, generation = Inputs(spark, source).read_stream(FACT_REVIEWS, pace)
    metric_columns = ["num_reviews", "tt_review_points", *STAR_COLUMNS.values()]
    totals_df = (
        review_totals(reviews_df)
        .withColumns(star_shares())
        .select("product_id", *metric_columns)
    )
    warehouse = Warehouse(spark, output)
    leader_table = warehouse.table("review_leader", totals_df.schema)

    def update_leader(scores_df: DataFrame) -> None:
        leader_table.replace(scores_df.orderBy(most_reviewed_first()).limit(1))

    scores_df = _upsert_streaming_totals(
        Stream(totals_df, generation),
        "product_id",
        "review_scores",
        warehouse,
        pace,
        update_leader,
    )
    leader_ids = [row.product_id for row in leader_table.read().collect()]
    return scores_df.withColumn("is_best", F.col("product_id").isin(leader_ids))


def stream_daily_order_totals(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: Pace = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Maintain daily order counts, units and revenue, including arbitrarily late orders."""
    inputs = Inputs(spark, source)
    orders_df, generation = inputs.read_stream(FACT_ORDERS, pace)
    daily_df = (
        filter_dated_orders(orders_df)
        .groupBy(F.expr(ORDER_DAY))
        .agg(
            F.expr("count(*) as order_count"),
            F.expr("sum(quantity) as units"),
            total_revenue().alias("revenue"),
        )
    )
    totals_df = with_holiday_flag(daily_df, inputs.dates, "order_day").select(
        "order_day", "is_public_holiday", "order_count", "units", "revenue"
    )
    stream = Stream(totals_df, generation)
    warehouse = Warehouse(spark, output)
    return _upsert_streaming_totals(
        stream, "order_day", "daily_order_totals", warehouse, pace
    )
