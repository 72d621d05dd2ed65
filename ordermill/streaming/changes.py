"""Maintain tables from change data capture (CDC) feeds.

Changes may be duplicated or arrive out of order with unbounded delay. No watermark can cover that,
so processed changes are tracked in the tables themselves rather than in the streaming state store.
"""

from collections import Counter
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.concurrency import run_concurrently
from ordermill.functions.days import IN_TRANSIT_SINCE, ORDER_DAY, is_late
from ordermill.operators.joins import find_hot_keys, skew_join
from ordermill.plans.holidays import holiday_report_from_counts, placed_in
from ordermill.schemas import (
    AGG_PUBLIC_HOLIDAY,
    BIGINT,
    DATE,
    FACT_SHIPMENTS,
    INT,
    ORDER_CHANGES,
    SHIPMENT_CHANGES,
    struct_of,
)
from ordermill.settings import (
    DEFAULT_STREAM_OPTIONS,
    DEFAULT_RULES,
    FIRST_INGESTION_DATE,
    Pace,
    BusinessRules,
)
from ordermill.sources.tables import Inputs, Source
from ordermill.storage.latest import LatestRowStore
from ordermill.storage.scratch import collect_small, create_local_df, materialize
from ordermill.storage.warehouse import Warehouse
from ordermill.streaming.batches import for_each_batch

_ORDER_DAYS_SCHEMA = struct_of(order_id=BIGINT, order_day=DATE)
_DAY_COUNTS_SCHEMA = struct_of(order_day=DATE, order_count=BIGINT)
_ORDER_STATES_SCHEMA = struct_of(order_id=BIGINT, product_id=BIGINT, order_day=DATE)
_SHIPMENT_STATES_SCHEMA = struct_of(
    shipment_id=BIGINT, order_id=BIGINT, in_transit_since=DATE
)
_LATE_SHIPMENTS_SCHEMA = struct_of(
    shipment_id=BIGINT,
    order_id=BIGINT,
    product_id=BIGINT,
    order_day=DATE,
    shipment_day=DATE,
    days_to_ship=INT,
)


def stream_shipment_upsert(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: Pace = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Upsert changes, such as dispatch and delivery dates, into the shipment fact table."""
    inputs = Inputs(spark, source)
    warehouse = Warehouse(spark, output)
    shipment_store = LatestRowStore(
        warehouse, FACT_SHIPMENTS.name, FACT_SHIPMENTS.schema, "shipment_id"
    )
    shipment_store.start_from(inputs.shipments)
    changes_df = inputs.read_stream(SHIPMENT_CHANGES, pace).rows
    # A load that overwrites the table clears this marker, which replays the entire feed.
    if "feed" not in shipment_store.table.progress:
        shipment_store.table.note({"feed": shipment_store.table.generation})
    checkpoint = warehouse.checkpoint(
        f"shipment_upsert_{shipment_store.table.progress['feed']}"
    )
    for_each_batch(
        changes_df, checkpoint, pace, lambda batch_df, _: shipment_store.merge(batch_df)
    )
    return shipment_store.table.read()


def stream_order_dedupe(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: Pace = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Deduplicate order changes, appending each to ``distinct_order_changes`` exactly once."""
    warehouse = Warehouse(spark, output)
    table = warehouse.table("distinct_order_changes", ORDER_CHANGES.schema)

    def append_new_changes(batch_df: DataFrame, _: int) -> None:
        new_changes_df = batch_df.dropDuplicates(["change_id"])
        if table.exists:
            existing_ids_df = table.read_keys(batch_df, "change_id").select("change_id")
            new_changes_df = new_changes_df.join(
                existing_ids_df, "change_id", "left_anti"
            )
        table.append(new_changes_df)

    changes_df = Inputs(spark, source).read_stream(ORDER_CHANGES, pace).rows
    for_each_batch(
        changes_df, warehouse.checkpoint("order_dedupe"), pace, append_new_changes
    )
    return table.read()


def stream_holiday_orders(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    ingestion_date: date = FIRST_INGESTION_DATE,
    rules: BusinessRules = DEFAULT_RULES,
    pace: Pace = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Update the holiday report from order changes, retracting counts when an order date changes.

    The year's daily order counts are stored alongside each order's date. Each batch adds its latest
    changes to the counts and subtracts the rows they replace, so the facts are counted only once.
    """
    inputs, warehouse, year = (
        Inputs(spark, source),
        Warehouse(spark, output),
        rules.holiday_year,
    )
    order_store = LatestRowStore(
        warehouse, f"order_days_{year}", _ORDER_DAYS_SCHEMA, "order_id"
    )

    def compute_updated_counts(added_df: DataFrame, removed_df: DataFrame) -> dict:
        deltas_df = added_df.selectExpr("order_day", "1 as step").union(
            removed_df.selectExpr("order_day", "-1 as step")
        )
        by_day = deltas_df.filter(F.year("order_day") == year).groupBy("order_day")
        counts = Counter(order_store.table.progress)
        for row in collect_small(by_day.agg(F.expr("sum(step) as step"))):
            counts[str(row["order_day"])] += row["step"]
        return counts

    def write_report() -> DataFrame:
        daily_counts = [
            {"order_day": date.fromisoformat(day), "order_count": count}
            for day, count in order_store.table.progress.items()
        ]
        counts_df = create_local_df(spark, daily_counts, _DAY_COUNTS_SCHEMA)
        report_df = holiday_report_from_counts(
            counts_df, inputs.dates, ingestion_date, year
        )
        return warehouse.save_report(AGG_PUBLIC_HOLIDAY, collect_small(report_df))

    def process_batch(batch_df: DataFrame, _: int) -> None:
        nonlocal report_df
        updates_df = materialize(order_store.newer(batch_df.selectExpr("*", ORDER_DAY)))
        replaced_df = order_store.table.read_keys(updates_df, "order_id")
        order_store.table.upsert(
            updates_df, ["order_id"], compute_updated_counts(updates_df, replaced_df)
        )
        report_df = write_report()

    if not order_store.table.exists:
        facts_df = placed_in(inputs.orders, year).selectExpr("order_id", ORDER_DAY)
        order_store.start_from(
            facts_df, compute_updated_counts(facts_df, facts_df.limit(0))
        )
    report_df, checkpoint = None, warehouse.checkpoint(f"holiday_orders_{year}")
    for_each_batch(
        inputs.read_stream(ORDER_CHANGES, pace).rows, checkpoint, pace, process_batch
    )
    return write_report() if report_df is None else report_df


def stream_late_shipments(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    rules: BusinessRules = DEFAULT_RULES,
    pace: Pace = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Join the order and shipment streams to maintain the ``late_shipments`` table.

    A shipment record may arrive long before its order. It is removed from the table when a newer
    change marks it delivered or corrects a date. Each batch re-evaluates only affected shipments.
    """
    inputs = Inputs(spark, source)
    warehouse = Warehouse(spark, output)
    order_store = LatestRowStore(
        warehouse, "order_states", _ORDER_STATES_SCHEMA, "order_id"
    )
    shipment_store = LatestRowStore(
        warehouse, "shipment_states", _SHIPMENT_STATES_SCHEMA, "shipment_id"
    )
    late_table = warehouse.table("late_shipments", _LATE_SHIPMENTS_SCHEMA)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        order_batch_df = batch_df.filter("is_order")
        shipment_batch_df = batch_df.filter("not is_order")
        run_concurrently(
            spark,
            lambda: order_store.merge(order_batch_df),
            lambda: shipment_store.merge(shipment_batch_df),
        )
        if late_table.exists:
            shipment_changed_df = shipment_store.table.read_keys(
                shipment_batch_df, "shipment_id"
            )
            order_changed_df = shipment_store.table.read_keys(
                order_batch_df, "order_id"
            ).dropna()
            affected_df = materialize(
                shipment_changed_df.union(order_changed_df).distinct()
            )
            orders_df = order_store.table.read_keys(affected_df, "order_id")
        else:
            affected_df = shipment_store.table.read()
            orders_df = order_store.table.read()
        classified_df = _classify_late_shipments(affected_df, orders_df, rules)
        late_table.upsert(
            classified_df, ["shipment_id"], deleted="days_to_ship is null"
        )

    order_stream_df = inputs.read_stream(ORDER_CHANGES, pace).rows.selectExpr(
        "true as is_order", "change_id", "order_id", "product_id", ORDER_DAY
    )
    shipment_stream_df = inputs.read_stream(SHIPMENT_CHANGES, pace).rows.selectExpr(
        "false as is_order", "change_id", "shipment_id", "order_id", IN_TRANSIT_SINCE
    )
    changes_df = order_stream_df.unionByName(
        shipment_stream_df, allowMissingColumns=True
    )
    for_each_batch(
        changes_df, warehouse.checkpoint("late_shipments"), pace, process_batch
    )
    return late_table.read()


def _classify_late_shipments(
    shipments_df: DataFrame, orders_df: DataFrame, rules: BusinessRules
) -> DataFrame:
    """Return each shipment in the ``late_shipments`` schema, with null ``days_to_ship`` if not late."""
    hot_keys = find_hot_keys("order_id", shipments_df)
    return skew_join(
        shipments_df, orders_df.drop("change_id"), "order_id", "left", hot_keys
    ).select(
        "shipment_id",
        *_ORDER_STATES_SCHEMA.names,
        F.expr("in_transit_since as shipment_day"),
        F.when(is_late(rules), F.datediff("in_transit_since", "order_day")).alias(
            "days_to_ship"
        ),
    )
