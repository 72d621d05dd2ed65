"""Full loads of each dataset's landing CSV files into a typed table."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from ordermill.concurrency import map_concurrently
from ordermill.schemas import (
    BIGINT,
    ORDERS,
    REVIEWS,
    SHIPMENTS,
    TEXT,
    Dataset,
    struct_of,
)
from ordermill.sources import inference
from ordermill.sources.landing import open_landing
from ordermill.sources.tables import Source
from ordermill.storage.facts import FactStore
from ordermill.storage.files import encode_folder_name
from ordermill.storage.scratch import create_local_df
from ordermill.storage.warehouse import Warehouse

_INFERRED_COLUMNS_SCHEMA = struct_of(
    dataset=TEXT,
    column_name=TEXT,
    inferred_kind=TEXT,
    row_count=BIGINT,
    null_count=BIGINT,
)


def _load(
    spark: SparkSession, source: Source, output: str | None, dataset: Dataset
) -> DataFrame:
    landing = open_landing(spark, source)
    landing.require([dataset])
    return FactStore(Warehouse(spark, output), dataset).replace(landing)


def load_fact_orders(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Overwrite the order fact table from CSV files, matching columns by name to a fixed schema.

    Rows that fail type conversion go to ``rejected_orders``. Duplicate rows and ids are kept.
    """
    return _load(spark, source, output, ORDERS)


def load_fact_reviews(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Overwrite the review fact table from CSV files, matching columns by name to a fixed schema.

    Rows without two valid integers go to ``rejected_reviews``. Ratings outside 1 to 5 are loaded.
    """
    return _load(spark, source, output, REVIEWS)


def load_fact_shipments(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Overwrite the shipment fact table from CSV files, matching columns by name to a fixed schema.

    Rows with an unparseable date go to ``rejected_shipment_deliveries``, since a null date would
    make the shipment look open.
    """
    return _load(spark, source, output, SHIPMENTS)


def inferred_schema_load(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Load each dataset into ``inferred_<dataset>`` and return the inferred column types."""
    landing = open_landing(spark, source)
    warehouse = Warehouse(spark, output)

    def load_dataset(dataset: str) -> list[dict]:
        delivery = landing.read(dataset)
        columns = inference.infer_columns(delivery)
        if columns:
            table = warehouse.table(f"inferred_{encode_folder_name(dataset)}")
            table.replace(inference.read_inferred(delivery, columns))
        return [{"dataset": dataset, **asdict(column)} for column in columns]

    profiles = map_concurrently(spark, load_dataset, sorted(landing.datasets()))
    return create_local_df(
        spark, [row for rows in profiles for row in rows], _INFERRED_COLUMNS_SCHEMA
    )
