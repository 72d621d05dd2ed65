"""Change data capture (CDC) jobs for inserts and updates. A higher ``change_id`` is more recent."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermill.operators.joins import semi_join_keys, anti_join_keys
from ordermill.plans import changes
from ordermill.schemas import FACT_ORDERS, TEXT, struct_of
from ordermill.sources.tables import Inputs, Source
from ordermill.storage.latest import LatestRowStore, with_null_change_id
from ordermill.storage.scratch import collect_small, materialize
from ordermill.storage.warehouse import Warehouse

_ORDERS_BY_MONTH_SCHEMA = StructType(
    [*FACT_ORDERS.schema, *struct_of(order_month=TEXT)]
)


def merge_order_changes(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Upsert new and updated orders into the orders fact table and return the merged table.

    The table is initialized from the source fact table. Drops may arrive out of order or more than
    once. Rows that have never changed have a null ``change_id``.
    """
    inputs = Inputs(spark, source)
    store = LatestRowStore(
        Warehouse(spark, output), FACT_ORDERS.name, FACT_ORDERS.schema, "order_id"
    )
    store.start_from(inputs.orders)
    store.merge(inputs.order_changes)
    return store.table.read()


def detect_order_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Classify incoming orders as new, updated or unchanged, and list the changed columns."""
    inputs = Inputs(spark, source)
    return changes.classify_order_changes(inputs.orders, inputs.order_changes)


def refresh_order_months(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Upsert order changes into ``orders_by_month``, overwriting only the affected partitions.

    Returns monthly row counts before and after. The table is initialized from the order facts.
    """
    inputs = Inputs(spark, source)
    store = LatestRowStore(
        Warehouse(spark, output), "orders_by_month", _ORDERS_BY_MONTH_SCHEMA, "order_id"
    )
    table = store.table
    if not table.exists:
        table.replace_partitions(
            with_null_change_id(changes.with_order_month(inputs.orders)), "order_month"
        )
    existing_df = table.read()
    upserts_df = materialize(
        store.newer(changes.with_order_month(inputs.order_changes))
    )
    affected_df = semi_join_keys(existing_df, upserts_df, "order_id").unionByName(
        upserts_df
    )
    affected_months = {
        row["order_month"]
        for row in collect_small(affected_df.select("order_month").distinct())
    }
    unchanged_df = anti_join_keys(table.read(affected_months), upserts_df, ["order_id"])
    table.replace_partitions(
        unchanged_df.unionByName(upserts_df), "order_month", affected_months
    )
    return changes.compare_monthly_counts(existing_df, table.read()).withColumn(
        "touched", F.col("order_month").isin(sorted(affected_months))
    )


def shipment_version_history(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write an SCD Type 2 shipment history, with each version valid until the next change."""
    history_df = changes.build_shipment_history(Inputs(spark, source).shipment_changes)
    return Warehouse(spark, output).save("shipment_history", history_df)


def shipment_merge_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile each shipment drop's rows as duplicate, stale, inserted or updated."""
    inputs = Inputs(spark, source)
    return changes.audit_shipment_drops(inputs.shipments, inputs.shipment_changes)


def order_change_lag(spark: SparkSession, source: Source) -> DataFrame:
    """Report the arrival lag of each drop of order changes to determine the backfill range."""
    return changes.compute_arrival_lags(Inputs(spark, source).order_changes)
