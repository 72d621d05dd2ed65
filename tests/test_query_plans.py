"""Tests for physical plan properties whose effects only show on large tables."""

import re
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import pytest

from ordermill.jobs import products, shipments
from ordermill.jobs.layout import bucket_facts_by_order
from ordermill.operators import constraints, joins
from ordermill.operators.merge import filter_newer_rows
from ordermill.plans import quality
from ordermill.plans.pairs import pairs
from ordermill.schemas import ORDERS
from ordermill.sources import csv
from ordermill.sources.landing import open_landing
from ordermill.sources.tables import Inputs, MissingInputError
from ordermill.storage.table import Table
from tests.support.compare import assert_same_rows
from tests.support.tables import (
    ORDER_HEADER,
    order,
    shipment,
    write_files,
    write_tables,
)

# The JVM interprets methods larger than this many bytes instead of JIT-compiling them.
JIT_METHOD_SIZE_LIMIT = 8_000


@pytest.fixture
def inputs(spark, small_shop, configure) -> Inputs:
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.maxMetadataStringLength", 1_000)
    return Inputs(spark, small_shop)


def explain_plan(df, mode: str = "simple") -> str:
    with redirect_stdout(StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def count_shuffles(df) -> int:
    return len(re.findall(r"- Exchange ", explain_plan(df)))


def count_shuffled_rows(df) -> int:
    """Sum the rows written by all exchanges. `df` must have been collected with AQE disabled."""

    def count_subtree(node) -> int:
        metric = node.metrics().get("shuffleRecordsWritten")
        children = (node.children().apply(i) for i in range(node.children().size()))
        return (metric.get().value() if metric.isDefined() else 0) + sum(
            map(count_subtree, children)
        )

    return count_subtree(df._jdf.queryExecution().executedPlan())


def test_best_product_filter_is_pushed_down_to_order_scans(spark, inputs, small_shop):
    plan = explain_plan(products.best_product_breakdown(spark, small_shop))
    scans = [line for line in plan.splitlines() if "fact_orders.parquet" in line]
    assert scans and all("EqualTo(product_id," in scan for scan in scans)


def test_merge_scan_skips_target_rows_older_than_batch(inputs):
    target_df = inputs.shipment_changes
    plan = explain_plan(
        filter_newer_rows(target_df, inputs.order_changes, "order_id", ["change_id"])
    )
    assert re.search(
        r"DataFilters: \[.*change_id#\d+L >= Subquery.*shipment_changes", plan
    )


@pytest.fixture
def upserted(spark, inputs, output) -> Table:
    """Create a table of 90,000 rows, a third with one hot key, then upsert 100 consecutive keys."""
    table = Table(spark, output)
    table.replace(spark.range(90_000).selectExpr("if(id % 3 = 0, 50, id) as key", "id"))
    for start in (0, 50):
        table.upsert(
            spark.range(start, start + 50).selectExpr("id as key", "-id as id"), ["key"]
        )
    return table


@pytest.mark.parametrize("broadcast_limit", [100, 99])
def test_upserted_table_read_shuffles_few_rows(upserted, monkeypatch, broadcast_limit):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_limit)
    df = upserted.read()
    unchanged_rows = [(key, key) for key in range(100, 90_000) if key % 3]
    assert sorted(df.collect()) == [
        *((key, -key) for key in range(100)),
        *unchanged_rows,
    ]
    assert count_shuffled_rows(df) < 500


def test_upserted_keys_are_not_broadcast_per_reader(upserted, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 100)
    df = upserted.read(readers=20)
    assert all(
        "_range" in line for line in explain_plan(df).splitlines() if "Join" in line
    )
    assert sorted(df.collect()) == sorted(upserted.read().collect())


@pytest.mark.parametrize(
    "column, expected", [("key", [(7, -7), (700, 700)]), ("id", [(700, 700)])]
)
def test_upserted_table_lookup_shuffles_few_rows(spark, upserted, column, expected):
    df = upserted.read_keys(
        spark.sql(f"FROM VALUES 7L, 700L, 90000L AS ({column})"), column
    )
    assert sorted(df.collect()) == expected and count_shuffled_rows(df) < 500


def test_order_id_partitioning_is_reused_across_steps(spark, inputs, small_shop):
    assert count_shuffles(quality.deduplicate_orders(inputs.orders)) == 1
    assert count_shuffles(shipments.customer_delivery_summary(spark, small_shop)) == 3


def get_hash_partition_counts(df, key: str) -> list[int]:
    return [
        int(n)
        for n in re.findall(
            rf"hashpartitioning\({key}#\d+L?, (\d+)\)", explain_plan(df)
        )
    ]


@pytest.mark.parametrize("count", [6_000_000, 24_000_000])
def test_deduplication_partitions_scale_with_order_count(spark, count):
    orders_df = spark.range(count).selectExpr("id as order_id", "id % 9 as quantity")
    (num_partitions,) = get_hash_partition_counts(
        quality.deduplicate_orders(orders_df), "order_id"
    )
    assert count / num_partitions <= 500_000


@pytest.mark.parametrize("key", ["id", "if(id % 3 = 0, 'hot', string(id))"])
def test_duplicate_key_check_uses_small_partitions(spark, key):
    df = spark.range(6_000_000).selectExpr(f"{key} as key", "id % 2 as value")
    partition_counts = get_hash_partition_counts(
        constraints.repeated_keys(df, "key"), "key"
    )
    assert 6_000_000 / max(partition_counts) <= 500_000


def test_bucketed_facts_join_without_shuffle(spark, inputs, small_shop, output):
    for _ in range(2):
        summary = bucket_facts_by_order(spark, small_shop, output, buckets=4).collect()
    assert summary[0] == ("fact_orders", inputs.orders.count(), 4)
    bucketed = Inputs(spark, [f"catalog:{Path(output).name}_bucketed", small_shop])
    assert count_shuffles(pairs(bucketed.orders, bucketed.shipments)) == 0
    for actual_df, expected_df in zip(bucketed.shop, inputs.shop):
        assert_same_rows(actual_df.collect(), expected_df.collect())


def test_skew_join_of_bucketed_facts_shuffles_only_hot_keys(
    spark, inputs, source, output
):
    order_rows = [order(i, "2022-01-01") for i in range(8_000)]
    shipment_rows = [shipment(i, i if i % 3 else 5) for i in range(12_000)]
    write_tables(source, fact_orders=order_rows, fact_shipment_deliveries=shipment_rows)
    assert [
        row.buckets for row in bucket_facts_by_order(spark, source, output).collect()
    ] == [8, 8]
    bucketed = Inputs(spark, f"catalog:{Path(output).name}_bucketed")
    hot_keys = joins.find_hot_keys("order_id", bucketed.orders, bucketed.shipments)
    joined_df = joins.skew_join(
        bucketed.orders, bucketed.shipments, "order_id", hot=hot_keys
    )
    assert len(joined_df.collect()) == 4_000 + 5_333
    assert count_shuffled_rows(joined_df) == 4_001 + hot_keys.right[5]

    write_tables(source, fact_orders=[order(1, None)])
    with pytest.raises(MissingInputError, match="fact_orders is stale"):
        bucketed.orders.count()


@pytest.mark.parametrize("read", [csv.read_by_name, csv.read_by_position])
def test_lines_are_split_once_in_compiled_code_and_never_shuffled(
    spark, inputs, source, read
):
    landing = open_landing(
        spark, write_files(source, {"orders.csv": [ORDER_HEADER, "1"]})
    )
    lines_df = read(landing.read(ORDERS.name), ORDERS)
    plan = explain_plan(csv.select_rejected_rows(lines_df))
    assert plan.count("split(line#") == 1 and plan.count("split(header#") <= 1
    assert count_shuffles(lines_df) == 0
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", explain_plan(lines_df, "codegen")
    )
    assert max(map(int, method_sizes)) < JIT_METHOD_SIZE_LIMIT
