"""Staging jobs: loading raw files without validation, and promoting staged rows to fact tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.concurrency import map_concurrently, run_concurrently
from ordermill.operators.constraints import require_unique
from ordermill.operators.conversion import (
    typed_column_exprs,
    filter_without_pushdown,
    with_typed_values,
)
from ordermill.operators.joins import union_all
from ordermill.operators.ordering import with_sequential_ids
from ordermill.plans.deliveries import compute_control_totals
from ordermill.plans.quality import deduplicate_with_counts
from ordermill.schemas import (
    DATASETS,
    ORDERS,
    REVIEWS,
    SHIPMENTS,
    STAGING_REVIEWS,
    Dataset,
)
from ordermill.sources import csv
from ordermill.sources.landing import open_landing
from ordermill.sources.tables import Inputs, Source
from ordermill.storage.scratch import cached, materialize_small
from ordermill.storage.table import Table
from ordermill.storage.warehouse import Warehouse

_REVIEW_OUTCOME = """case when bad_column = 'product_id' then 'missing_product'
                          when problem = 'missing' then 'missing_review'
                          when problem = 'unreadable' then 'bad_review'
                          else 'accepted' end as outcome"""


def _get_staging_reviews_table(warehouse: Warehouse) -> Table:
    return warehouse.table(STAGING_REVIEWS.name, STAGING_REVIEWS.schema)


def _assign_review_ids(lines: DataFrame, staged_df: DataFrame) -> DataFrame:
    """Build staging rows with sequential ids in arrival order, starting after the max staged id."""
    (max_id,) = staged_df.agg(F.max("review_id")).first()
    reviews = csv.staged(lines, [*csv.ARRIVAL_ORDER, *REVIEWS.fact.columns])
    numbered_df = with_sequential_ids(
        reviews, csv.ARRIVAL_ORDER, "review_id", start=(max_id or 0) + 1
    )
    return numbered_df.select(STAGING_REVIEWS.columns)


def staging_copy_load(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Append all landing files to the staging tables by column position and return control totals.

    Dates and reviews stay strings, and prices are exact decimals. A price that exceeds Spark's
    decimal precision is preserved in ``unit_price_exact`` or ``total_price_exact``. The load is not
    idempotent: a rerun appends every row again. Rejected rows are appended to ``refused_<dataset>``.
    """
    landing = open_landing(spark, source)
    warehouse = Warehouse(spark, output)

    def stage_dataset(dataset: Dataset) -> DataFrame:
        table = warehouse.table(dataset.staging.name)
        with cached(csv.read_by_position(landing.read(dataset.name), dataset)) as lines:
            if dataset is REVIEWS:
                staged_df = _assign_review_ids(
                    lines, _get_staging_reviews_table(warehouse).read()
                )
            else:
                exact_columns = csv.get_exact_decimal_columns(dataset).values()
                staged_df = csv.staged(
                    lines, [*dataset.staging.columns, *exact_columns]
                )
            totals, *_ = run_concurrently(
                spark,
                lambda: materialize_small(compute_control_totals(lines, dataset)),
                lambda: table.append(staged_df),
                lambda: warehouse.table(f"refused_{dataset.name}").append(
                    csv.select_rejected_rows(lines)
                ),
            )
        return totals

    return union_all(map_concurrently(spark, stage_dataset, DATASETS))


def append_reviews_with_serial_ids(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Append incoming reviews to staging with gapless sequential ids, and return the new rows.

    If the output has no staged reviews yet, it is first seeded with those of the source.
    """
    table = _get_staging_reviews_table(Warehouse(spark, output))
    if table.read().isEmpty():
        table.append(Inputs(spark, source).read(STAGING_REVIEWS))
    lines = csv.read_by_position(
        open_landing(spark, source).read(REVIEWS.name), REVIEWS
    )
    new_reviews = _assign_review_ids(lines, table.read())
    require_unique(table.read().union(new_reviews), "review_id")
    table.append(new_reviews)
    return new_reviews


def _promote(
    validated_df: DataFrame, facts: DataFrame, dataset: Dataset, warehouse: Warehouse
) -> DataFrame:
    """Write and return the fact table, quarantining invalid rows with their staged values."""
    reason_expr = "concat(bad_column, ' is ', problem) as reason"
    rejected_df = filter_without_pushdown(
        validated_df, "problem is not null"
    ).selectExpr(*dataset.staging.columns, reason_expr)
    saved_facts, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.save(dataset.fact.name, facts),
        lambda: warehouse.save(f"rejected_{dataset.staging.name}", rejected_df),
    )
    return saved_facts


def _select_valid_typed_rows(validated_df: DataFrame, dataset: Dataset) -> DataFrame:
    return filter_without_pushdown(validated_df, "problem is null").selectExpr(
        *typed_column_exprs(dataset.fact)
    )


def _promote_distinct(
    spark: SparkSession, source: Source, output: str | None, dataset: Dataset
) -> DataFrame:
    validated_df = with_typed_values(
        Inputs(spark, source).read(dataset.staging), dataset.fact
    )
    facts = deduplicate_with_counts(_select_valid_typed_rows(validated_df, dataset))
    return _promote(validated_df, facts, dataset, Warehouse(spark, output))


def promote_staged_orders(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Promote staged orders to typed facts, quarantining invalid rows and deduplicating."""
    return _promote_distinct(spark, source, output, ORDERS)


def promote_staged_shipments(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Promote staged shipments to typed facts, quarantining invalid rows and deduplicating.

    A row with an unparseable date is quarantined rather than treated as an open shipment.
    """
    return _promote_distinct(spark, source, output, SHIPMENTS)


def promote_staged_reviews(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Promote staged reviews to facts with numeric ratings, and return each validation outcome.

    Identical rows represent separate reviews, so they are not deduplicated.
    """
    validated_df = with_typed_values(
        Inputs(spark, source).read(STAGING_REVIEWS), REVIEWS.fact
    )
    _promote(
        validated_df,
        _select_valid_typed_rows(validated_df, REVIEWS),
        REVIEWS,
        Warehouse(spark, output),
    )
    return validated_df.selectExpr(
        "review_id", *typed_column_exprs(REVIEWS.fact), _REVIEW_OUTCOME
    )
