"""Schemas and constraints for all input and published tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
EXACT_DECIMAL = DecimalType(38, 18)
INT = IntegerType()
TEXT = StringType()
TIMESTAMP = TimestampNTZType()


@dataclass(frozen=True)
class Limit:
    """Inclusive bounds on a numeric value or a string's length."""

    low: int
    high: int

    def __contains__(self, value: int) -> bool:
        return self.low <= value <= self.high


INT_RANGE = Limit(-(2**31), 2**31 - 1)


def struct_of(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and the constraints that Parquet cannot enforce."""

    name: str
    schema: StructType
    required: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    limits: Mapping[str, Limit] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


FACT_ORDERS = TableSpec(
    "fact_orders",
    struct_of(
        order_id=BIGINT,
        customer_id=BIGINT,
        order_date=TIMESTAMP,
        product_id=BIGINT,
        unit_price=DOUBLE,
        quantity=INT,
        total_price=DOUBLE,
    ),
    required=("order_id", "customer_id", "product_id", "quantity"),
    key=("order_id",),
)
FACT_REVIEWS = TableSpec(
    "fact_reviews",
    struct_of(product_id=BIGINT, review=INT),
    required=("product_id", "review"),
)
FACT_SHIPMENTS = TableSpec(
    "fact_shipment_deliveries",
    struct_of(
        shipment_id=BIGINT,
        order_id=BIGINT,
        shipment_date=TIMESTAMP,
        delivery_date=TIMESTAMP,
    ),
    required=("shipment_id", "order_id"),
    key=("shipment_id",),
)

# Lineage columns of a stored fact row. The version with the greater values is newer, so a change
# record takes precedence over any delivered line. ``is_merged`` is false for rows from a full load.
PROVENANCE = struct_of(
    change_id=BIGINT, drop_date=DATE, file_name=TEXT, line_no=BIGINT, is_merged=BOOLEAN
)

DIM_PRODUCTS = TableSpec(
    "dim_products", struct_of(product_id=BIGINT, product_name=TEXT), key=("product_id",)
)
DIM_DATES = TableSpec(
    "dim_dates",
    struct_of(calendar_dt=DATE, day_of_the_week_num=INT, working_day=BOOLEAN),
    key=("calendar_dt",),
)

STAGING_ORDERS = TableSpec(
    "staging_orders",
    struct_of(
        order_id=BIGINT,
        customer_id=BIGINT,
        order_date=TEXT,
        product_id=BIGINT,
        unit_price=EXACT_DECIMAL,
        quantity=INT,
        total_price=EXACT_DECIMAL,
    ),
)
STAGING_REVIEWS = TableSpec(
    "staging_reviews",
    struct_of(review_id=BIGINT, product_id=BIGINT, review=TEXT),
    key=("review_id",),
)
STAGING_SHIPMENTS = TableSpec(
    "staging_shipment_deliveries",
    struct_of(
        shipment_id=BIGINT, order_id=BIGINT, shipment_date=TEXT, delivery_date=TEXT
    ),
    limits={"shipment_date": Limit(0, 200), "delivery_date": Limit(0, 200)},
)

STORED_TABLES = {
    spec.name: spec
    for spec in (
        *(FACT_ORDERS, FACT_REVIEWS, FACT_SHIPMENTS),
        *(DIM_PRODUCTS, DIM_DATES),
        *(STAGING_ORDERS, STAGING_REVIEWS, STAGING_SHIPMENTS),
    )
}

LANDING_LINES = TableSpec(
    "landing_lines",
    struct_of(dataset=TEXT, drop_date=DATE, file_name=TEXT, line_no=BIGINT, line=TEXT),
)


def _change_feed_spec(name: str, fact_spec: TableSpec) -> TableSpec:
    """Build a change feed spec: all fact columns plus a version number and an arrival date."""
    metadata_schema = struct_of(change_id=BIGINT, drop_date=DATE)
    return TableSpec(
        name,
        StructType(metadata_schema.fields + fact_spec.schema.fields),
        key=("change_id",),
    )


ORDER_CHANGES = _change_feed_spec("order_changes", FACT_ORDERS)
SHIPMENT_CHANGES = _change_feed_spec("shipment_changes", FACT_SHIPMENTS)


@dataclass(frozen=True)
class Dataset:
    """A source CSV dataset. Its standard header lists the fact table's columns in order."""

    name: str
    fact: TableSpec
    staging: TableSpec

    @property
    def quarantine(self) -> str:
        """Name of the table for rejected lines that can't be loaded into the fact table."""
        return f"rejected_{self.name}"


ORDERS = Dataset("orders", FACT_ORDERS, STAGING_ORDERS)
REVIEWS = Dataset("reviews", FACT_REVIEWS, STAGING_REVIEWS)
SHIPMENTS = Dataset("shipment_deliveries", FACT_SHIPMENTS, STAGING_SHIPMENTS)
DATASETS = (ORDERS, REVIEWS, SHIPMENTS)

# Published column names for review percentages (by star rating) and holiday orders (by month).
STAR_COLUMNS = {
    stars: f"pct_{word}_star_review"
    for stars, word in enumerate("one two three four five".split(), start=1)
}
MONTH_COLUMNS = {
    month: f"tt_order_hol_{name}"
    for month, name in enumerate(
        "jan feb mar apr may jun jul aug sep oct nov dec".split(), start=1
    )
}


def _daily_report_spec(
    name: str, limits: Mapping[str, Limit], **columns: DataType
) -> TableSpec:
    """Build a report spec keyed by ingestion date, with all columns required."""
    schema = struct_of(ingestion_date=DATE, **columns)
    return TableSpec(name, schema, tuple(schema.names), ("ingestion_date",), limits)


BEST_PERFORMING_PRODUCT = _daily_report_spec(
    "best_performing_product",
    {"product_name": Limit(0, 50)},
    product_name=TEXT,
    most_ordered_day=DATE,
    is_public_holiday=BOOLEAN,
    tt_review_points=INT,
    **dict.fromkeys(STAR_COLUMNS.values(), DOUBLE),
    pct_early_shipments=DOUBLE,
    pct_late_shipments=DOUBLE,
)
AGG_PUBLIC_HOLIDAY = _daily_report_spec(
    "agg_public_holiday", {}, **dict.fromkeys(MONTH_COLUMNS.values(), INT)
)
AGG_SHIPMENTS = _daily_report_spec(
    "agg_shipments", {}, tt_late_shipments=INT, tt_undelivered_items=INT
)
DAILY_REPORTS = (BEST_PERFORMING_PRODUCT, AGG_PUBLIC_HOLIDAY, AGG_SHIPMENTS)
