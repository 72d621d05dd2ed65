"""Table layout jobs: publishing SQL views, bucketing, and small-file compaction."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from ordermill.concurrency import map_concurrently
from ordermill.operators.joins import (
    find_hot_keys,
    null_safe_isin,
    get_shuffle_partitions,
    union_all,
)
from ordermill.schemas import (
    DOUBLE,
    FACT_ORDERS,
    FACT_REVIEWS,
    FACT_SHIPMENTS,
    ORDER_CHANGES,
    SHIPMENT_CHANGES,
    TIMESTAMP,
    TableSpec,
)
from ordermill.sources.tables import Inputs, MissingInputError, Source, get_locations
from ordermill.storage.latest import LatestRowStore
from ordermill.storage.scratch import materialize_small
from ordermill.storage.table import TARGET_FILE_BYTES
from ordermill.storage.warehouse import Warehouse

_CHANGE_FEEDS = {FACT_ORDERS.name: ORDER_CHANGES, FACT_SHIPMENTS.name: SHIPMENT_CHANGES}


def serve_facts_by_name(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    database: str = "staging",
) -> DataFrame:
    """Merge both change feeds into the fact tables and publish the tables as SQL views.

    Fact tables missing from the output are initialised from the source. Every subsequent load or
    merge into the output refreshes the views in ``database``. Returns per-column control totals,
    computed by querying those views.
    """
    inputs = Inputs(spark, source)
    warehouse = Warehouse(spark, output)
    warehouse.also_serve_in(database)

    def publish_table(spec: TableSpec) -> DataFrame:
        if change_feed := _CHANGE_FEEDS.get(spec.name):
            store = LatestRowStore(warehouse, spec.name, spec.schema, *spec.key)
            store.start_from(inputs.read(spec))
            store.merge(inputs.read(change_feed))
        elif (table := warehouse.table(spec.name)).exists:
            warehouse.serve(table)
        else:
            table.replace(inputs.read(spec))
        view_df = spark.sql(f"SELECT * FROM {database}.{spec.name}")
        totals = view_df.select(
            F.array(*map(_column_totals, view_df.schema)).alias("totals")
        )
        return materialize_small(
            totals.select(F.lit(spec.name).alias("table_name"), F.inline("totals"))
        )

    return union_all(
        map_concurrently(
            spark, publish_table, [FACT_ORDERS, FACT_REVIEWS, FACT_SHIPMENTS]
        )
    )


def _column_totals(column: StructField) -> Column:
    """Build a struct of row count, null count and control total for a column.

    Integers are summed directly and timestamps as days since the Unix epoch. Doubles get a null
    total because floating-point sums aren't exact.
    """
    value_expr = (
        f"unix_date(date({column.name}))"
        if column.dataType == TIMESTAMP
        else column.name
    )
    total_expr = (
        "null::decimal(38, 0)" if column.dataType == DOUBLE else _exact_sum(value_expr)
    )
    return F.expr(
        f"""struct('{column.name}' as column_name, '{column.dataType.simpleString()}' as data_type,
                   count(*) as row_count, count_if({column.name} is null) as null_count,
                   {total_expr} as control_total)"""
    )


def _exact_sum(value_expr: str) -> str:
    return f"coalesce(sum(cast({value_expr} as decimal(38, 0))), 0)"


def compact_appended_tables(
    spark: SparkSession, source: Source, target_file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact small files in an output folder's unpartitioned tables without changing their rows.

    Append jobs also compact periodically on their own. Cleanup of replaced files is left to the
    retention policy. Returns each table's control totals and its file counts before and after.
    """
    warehouse = Warehouse(spark, get_locations(source)[0])
    all_tables = warehouse.tables().items()
    tables = {
        name: table
        for name, table in all_tables
        if table.data_folders and not table.is_partitioned
    }
    if not tables:
        raise MissingInputError(f"no table in {warehouse.location}")

    def compact_table(name: str) -> DataFrame:
        table = tables[name]
        files_before = table.files().count()
        table.merge_small_files(target_file_bytes)
        files_after, bytes_after = (
            table.files().selectExpr("count(*)", "sum(length)").first()
        )
        df = table.read()
        sequence_col = next(
            (col for col in ("line_no", "change_id") if col in df.columns), "null"
        )
        return df.selectExpr(
            f"'{name}' as table_name",
            "count(*) as row_count",
            f"count(distinct {'drop_date' if 'drop_date' in df.columns else 'null'}) as drops",
            f"{_exact_sum(sequence_col)} as control_total",
            f"{files_before}L as files_before",
            f"{files_after}L as files_after",
            f"{bytes_after}L as bytes_after",
        )

    return union_all(map_concurrently(spark, compact_table, tables))


def bucket_facts_by_order(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Write orders and shipments bucketed by ``order_id`` so that joining them avoids a shuffle.

    Jobs read these tables when ``catalog:<output name>_bucketed`` is their first source, and reject
    them as stale once the source has changed. To handle skew, hot-key rows are written to separate
    files by multiple tasks and joined separately. Returns each table's row and bucket counts.
    """
    inputs = Inputs(spark, source)
    warehouse = Warehouse(spark, output)
    bucket_key = "order_id"

    def write_bucketed_table(spec: TableSpec) -> DataFrame:
        df = inputs.read(spec)
        num_buckets = buckets or get_shuffle_partitions(df)
        hot_keys = find_hot_keys(bucket_key, df).all
        parts = [
            df.filter(~null_safe_isin(bucket_key, hot_keys)).repartition(
                num_buckets, bucket_key
            )
        ]
        if hot_keys:
            parts.append(df.filter(null_safe_isin(bucket_key, hot_keys)))
        name = warehouse.save_bucketed(
            spec.name, parts, bucket_key, num_buckets, inputs.copy_properties(df)
        )
        return spark.table(name).selectExpr(
            f"'{spec.name}' as table_name",
            "count(*) as row_count",
            f"{num_buckets:d} as buckets",
        )

    return union_all(
        map_concurrently(spark, write_bucketed_table, [FACT_ORDERS, FACT_SHIPMENTS])
    )
