"""End-to-end tests for the daily loads, including failures injected at each write."""

import os
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ordermill.jobs import daily
from ordermill.jobs.changes import merge_order_changes
from ordermill.jobs.daily import (
    daily_full_load,
    incremental_daily_load,
    increments_on_full_load,
    withdraw_bad_drop,
)
from ordermill.jobs.layout import compact_appended_tables
from ordermill.jobs.products import conform_dim_products
from ordermill.jobs.quality import dedupe_fact_orders
from ordermill.operators import joins
from ordermill.schemas import DAILY_REPORTS, DATASETS
from ordermill.settings import Pace
from ordermill.sources.tables import MissingInputError
from ordermill.storage.warehouse import Warehouse
from ordermill.streaming.totals import stream_daily_order_totals, stream_review_scores
from tests.support.failures import stopped_before_commit_of
from tests.support.reads import reads_of
from tests.support.tables import (
    ORDER_HEADER,
    REVIEW_HEADER,
    SHIPMENT_HEADER,
    calendar_day,
    change_row,
    order,
    write_files,
    write_tables,
)

FIRST_DROP = {
    "orders/2022-09-01/a.csv": [
        ORDER_HEADER,
        "1,9,2021-01-01,5,1,1,1",
        "2,9,2022-08-21,5,1,1,1",
    ],
    "reviews/2022-09-01/a.csv": [REVIEW_HEADER, "5,4", "5,five"],
    "shipment_deliveries/2022-09-01/a.csv": [
        SHIPMENT_HEADER,
        "1,1,2021-01-07,",
        "2,2,,",
    ],
}
SECOND_DROP = {
    "reviews/2022-09-02/a.csv": [REVIEW_HEADER, "5,4"],
    "shipment_deliveries/2022-09-02/a.csv": [
        SHIPMENT_HEADER,
        "1,1,2021-01-07,2021-01-09",
        "?",
    ],
}
# Falls between the other two drops when the second is moved to day three (THIRD_DROP).
BAD_DROP = {
    "orders/2022-09-02/bad.csv": [
        ORDER_HEADER,
        "1,9,2020-05-05,6,1,1,1",
        "3,9,,5,1,1,1",
        "?",
    ],
    "reviews/2022-09-02/bad.csv": [REVIEW_HEADER, "5,1", "5,1"],
    "shipment_deliveries/2022-09-02/bad.csv": [SHIPMENT_HEADER, "1,2,,"],
}
THIRD_DROP = {
    name.replace("09-02", "09-03"): lines for name, lines in SECOND_DROP.items()
}
TABLES = [
    *(name for dataset in DATASETS for name in (dataset.fact.name, dataset.quarantine)),
    *(report.name for report in DAILY_REPORTS),
]


@pytest.fixture(scope="module")
def dimensions(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("dimensions"),
        dim_products=[(5, "Lamp")],
        dim_dates=[calendar_day("2021-01-01", working=False)],
    )


@pytest.fixture(scope="module")
def both_drops(tmp_path_factory, dimensions) -> list[str]:
    return [
        write_files(tmp_path_factory.mktemp("landing"), FIRST_DROP | SECOND_DROP),
        dimensions,
    ]


def snapshot_tables(spark, output: str) -> dict[str, list]:
    warehouse = Warehouse(spark, output)
    return {
        name: sorted(warehouse.table(name).read().collect(), key=repr)
        for name in TABLES
    }


@pytest.fixture(scope="module")
def undisturbed(spark, both_drops, tmp_path_factory) -> tuple[list, dict]:
    """Return the result and table snapshots of an uninterrupted incremental load of both drops."""
    output = str(tmp_path_factory.mktemp("shop"))
    runs_df = incremental_daily_load(spark, both_drops, output)
    return sorted(runs_df.collect()), snapshot_tables(spark, output)


def test_interrupted_full_load_writes_no_reports_and_recovers_on_rerun(
    spark, both_drops, output
):
    with stopped_before_commit_of("fact_reviews"):
        daily_full_load(spark, both_drops, output)
    assert not any(
        Warehouse(spark, output).table(report.name).exists for report in DAILY_REPORTS
    )
    (row,) = daily_full_load(spark, both_drops, output).collect()
    assert row[1:8] == (2, 2, 3, "Lamp", date(2021, 1, 1), False, 8)
    assert (row.tt_order_hol_jan, row.tt_late_shipments, row.tt_undelivered_items) == (
        1,
        1,
        1,
    )
    snapshot = snapshot_tables(spark, output)
    assert daily_full_load(spark, both_drops, output).collect() == [row]
    assert snapshot_tables(spark, output) == snapshot


def test_full_load_writes_nothing_if_an_input_is_missing(
    spark, source, both_drops, output
):
    landing, dimensions = both_drops
    with pytest.raises(MissingInputError, match="orders"):
        daily_full_load(spark, [write_files(source, SECOND_DROP), dimensions], output)
    with pytest.raises(MissingInputError, match="dim_products"):
        daily_full_load(spark, landing, output)
    assert not any(Path(output).iterdir())


def test_fact_read_count_is_independent_of_drop_count(spark, source, dimensions):
    def count_reads(drops: dict) -> int:
        with reads_of(spark, "fact_reviews") as actions:
            incremental_daily_load(spark, [write_files(source, drops), dimensions])
        return len(actions)

    assert 0 < count_reads(FIRST_DROP) == count_reads(SECOND_DROP | THIRD_DROP)


def test_multi_pass_reports_match_single_pass(
    spark, both_drops, output, undisturbed, monkeypatch
):
    monkeypatch.setattr(daily, "_DAYS_PER_PASS", 1)
    runs_df = incremental_daily_load(spark, both_drops, output)
    assert (sorted(runs_df.collect()), snapshot_tables(spark, output)) == undisturbed


def test_daily_runs_read_only_new_files_and_match_single_run(
    spark, source, dimensions, output, undisturbed
):
    incremental_daily_load(spark, [write_files(source, FIRST_DROP), dimensions], output)
    write_files(
        source, dict.fromkeys(FIRST_DROP, ["emptied", "after loading"]) | SECOND_DROP
    )
    for _ in range(2):
        runs_df = incremental_daily_load(spark, [source, dimensions], output)
        assert (
            sorted(runs_df.collect()),
            snapshot_tables(spark, output),
        ) == undisturbed


def test_loads_exactly_once_despite_failure_at_each_step(
    spark, both_drops, output, undisturbed
):
    steps = "loaded_files superseded_orders fact_orders agg_shipments daily_runs loaded_files"
    for table in steps.split():
        with stopped_before_commit_of(table):
            incremental_daily_load(spark, both_drops, output)
    runs_df = incremental_daily_load(spark, both_drops, output)
    assert (sorted(runs_df.collect()), snapshot_tables(spark, output)) == undisturbed


def test_interrupted_appends_do_not_duplicate_reviews(
    spark, both_drops, output, undisturbed
):
    for table in ("rejected_reviews", "fact_reviews", "daily_runs"):
        with stopped_before_commit_of(table):
            incremental_daily_load(
                spark, both_drops, output, pace=Pace(files_per_batch=1)
            )
    runs_df = incremental_daily_load(spark, both_drops, output)
    assert (sorted(runs_df.collect()), snapshot_tables(spark, output)) == undisturbed


def test_late_drop_is_backfilled_and_later_reports_are_restated(
    spark, source, dimensions, output, undisturbed
):
    for drop in (SECOND_DROP, FIRST_DROP):
        runs_df = incremental_daily_load(
            spark, [write_files(source, drop), dimensions], output
        )
        compact_appended_tables(spark, output)
    assert (sorted(runs_df.collect()), snapshot_tables(spark, output)) == undisturbed


@pytest.mark.parametrize("files_per_batch", [1, 2])
def test_batches_contain_complete_drops_regardless_of_part_files_and_mtimes(
    spark, source, dimensions, output, undisturbed, files_per_batch
):
    files = (SECOND_DROP | FIRST_DROP).items()
    parts = {
        f"{name}/part-{i}": [line]
        for name, lines in files
        for i, line in enumerate(lines)
    }
    write_files(source, parts)
    for offset, name in enumerate(sorted(parts, reverse=True)):
        os.utime(source / name, (offset + 1, offset + 1))
    options = Pace(files_per_batch)
    runs_df = incremental_daily_load(spark, [source, dimensions], output, pace=options)
    assert (sorted(runs_df.collect()), snapshot_tables(spark, output)) == undisturbed


def test_small_drop_does_not_rewrite_large_table(
    spark, source, dimensions, output, monkeypatch
):
    order_lines = [f"{i * 7919},{i * 31},2021-01-01,5,1,1,1" for i in range(200_000)]
    write_files(
        source, FIRST_DROP | {"orders/2022-09-01/b.csv": [ORDER_HEADER, *order_lines]}
    )
    daily_full_load(spark, [source, dimensions], output)
    writer_cls, sizes = type(spark.range(0).write), []
    write = writer_cls.parquet

    def get_size(folder: str) -> int:
        return sum(
            f.stat().st_size
            for f in Path(folder.removeprefix("file:")).rglob("*.parquet")
        )

    monkeypatch.setattr(
        writer_cls, "parquet", lambda w, p: (write(w, p), sizes.append(get_size(p)))
    )
    small_drop = {
        "orders/2022-09-02/a.csv": [ORDER_HEADER, order_lines[0], order_lines[-1]]
    }
    write_files(source, small_drop | THIRD_DROP)
    runs_df = incremental_daily_load(spark, [source, dimensions], output)
    assert {run.orders_stored for run in runs_df.collect()} == {200_002}
    assert 0 < 20 * sum(sizes) < get_size(f"{output}/fact_orders")


def test_merges_and_reports_share_the_broadcast_limit(
    spark, source, dimensions, monkeypatch
):
    broadcast, row_counts = F.broadcast, []
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 512)
    monkeypatch.setattr(joins, "KEY_RANGE_BITS", 8)
    monkeypatch.setattr(
        F, "broadcast", lambda df: row_counts.append(df.count()) or broadcast(df)
    )
    order_lines = [f"{i},9,2021-01-01,5,1,1,1" for i in range(2, 502)]
    write_files(
        source, FIRST_DROP | {"orders/2022-09-02/a.csv": [ORDER_HEADER, *order_lines]}
    )
    runs = sorted(increments_on_full_load(spark, [source, dimensions]).collect())
    metrics = [
        (run.orders_stored, run.tt_order_hol_jan, run.tt_undelivered_items)
        for run in runs
    ]
    assert metrics == [(2, 1, 1), (501, 501, 0)]
    assert max(row_counts) <= 512 / len(DATASETS)


def test_hot_key_detection_does_not_recount_fact_rows(
    spark, source, dimensions, monkeypatch
):
    original_hot_orders, calls = daily.hot_orders, []

    def spy_hot_orders(orders, shipments, *args):
        with reads_of(spark, "fact_orders") as actions:
            hot_keys = original_hot_orders(orders, shipments, *args)
        calls.append((actions, hot_keys.all, hot_keys.row_count))
        return hot_keys

    monkeypatch.setattr(daily, "hot_orders", spy_hot_orders)
    shipment_lines = [SHIPMENT_HEADER, *(f"{i},1,2021-01-07," for i in range(3, 3_003))]
    write_files(
        source, FIRST_DROP | {"shipment_deliveries/2022-09-01/b.csv": shipment_lines}
    )
    write_files(source, {"orders/2022-09-02/empty.csv": [ORDER_HEADER]} | THIRD_DROP)
    runs = sorted(increments_on_full_load(spark, [source, dimensions]).collect())
    assert [run.tt_late_shipments for run in runs] == [3_001, 3_001, 3_000]
    assert calls == [(["collect"], [1], 3_004), (["collect"], [1], 3_005)]


def test_chained_jobs_share_one_warehouse(spark, source, dimensions, output, tmp_path):
    def read_quantities() -> list[tuple]:
        sql = f"SELECT order_id, quantity FROM {Path(output).name}_staging.fact_orders"
        return sorted(spark.newSession().sql(sql).collect())

    def merge_change(change_id: int) -> None:
        (feed := tmp_path / f"feed{change_id}").mkdir()
        change = change_row(
            change_id, "2022-09-06", order(1, "2021-01-01", 5, quantity=change_id)
        )
        merge_order_changes(
            spark, [output, write_tables(feed, order_changes=[change])], output
        )

    def load_orders(day: int, *lines: str):
        write_files(source, {f"orders/2022-09-0{day}/more.csv": [ORDER_HEADER, *lines]})
        return increments_on_full_load(spark, [source, dimensions], output)

    write_files(source, FIRST_DROP)
    load_orders(1, *["3,9,,5,1,1,1"] * 2)
    assert read_quantities() == [(1, 1), (2, 1), (3, 1), (3, 1)]
    conform_dim_products(
        spark, [write_tables(tmp_path, dim_products=[(5, "Old")]), output], output
    )
    load_orders(2, "2,9,,5,1,2,1")
    merge_change(9)
    with pytest.raises(ValueError, match="has its own orders"):
        dedupe_fact_orders(spark, write_tables(tmp_path, fact_orders=[]), output)
    assert read_quantities() == [(1, 9), (2, 2), (3, 1), (3, 1)]
    dedupe_fact_orders(spark, output, output)
    merge_change(5)
    runs = sorted(load_orders(3, "1,9,,5,1,3,1", "2,9,,5,1,3,1").collect())
    assert read_quantities() == [(1, 9), (2, 3), (3, 1)]
    assert [(run.load_kind, run.orders_stored, run.product_name) for run in runs] == [
        ("full", 4, "Lamp"),
        ("incremental", 4, "Lamp"),
        ("incremental", 3, "Lamp"),
    ]


def test_incremental_loads_and_streams_resume_after_full_load(
    spark, source, dimensions, output
):
    def run_streams() -> tuple:
        totals_df = stream_daily_order_totals(spark, [output, dimensions], output)
        stream_review_scores(spark, output, output)
        top_product = Warehouse(spark, output).table("review_leader").read().first()
        return (
            sorted(str(row.order_day) for row in totals_df.collect()),
            top_product.num_reviews,
        )

    incremental_daily_load(spark, [write_files(source, FIRST_DROP), dimensions], output)
    assert run_streams() == (["2021-01-01", "2022-08-21"], 1)
    with stopped_before_commit_of("fact_reviews"):
        daily_full_load(spark, [write_files(source, SECOND_DROP), dimensions], output)
    with pytest.raises(ValueError, match="make a full load first"):
        incremental_daily_load(spark, [source, dimensions], output)
    daily_full_load(spark, [source, dimensions], output)
    table_names = [
        f"{Path(output).name}_staging.{dataset.fact.name}" for dataset in DATASETS
    ]
    assert [spark.table(name).count() for name in table_names] == [2, 2, 3]
    assert run_streams() == (["2021-01-01", "2022-08-21"], 2)
    incremental_daily_load(spark, [write_files(source, BAD_DROP), dimensions], output)
    assert [spark.table(name).count() for name in table_names] == [3, 4, 2]
    assert run_streams() == (["2020-05-05", "2022-08-21"], 4)


def test_drop_rollback_looks_up_superseded_rows_once(
    spark, both_drops, output, undisturbed
):
    incremental_daily_load(spark, both_drops, output)
    with reads_of(spark, "superseded_shipment_deliveries") as actions:
        rollback_df = withdraw_bad_drop(spark, both_drops, output, date(2022, 9, 2))
    assert sorted(rollback_df.collect()) == [
        ("reviews", "a.csv", 2, 5, "removed", None, None, None),
        (
            "shipment_deliveries",
            "a.csv",
            2,
            1,
            "restored",
            date(2022, 9, 1),
            "a.csv",
            2,
        ),
    ]
    assert (
        incremental_daily_load(spark, both_drops, output).collect()
        == undisturbed[0][:1]
    )
    assert actions.count("write") == 1


def test_incremental_load_rejects_fact_table_owned_by_another_job(
    spark, both_drops, output
):
    Warehouse(spark, output).save(
        "fact_reviews", spark.sql("SELECT 5L product_id, 4 review")
    )
    with pytest.raises(Exception, match="belongs to another job"):
        incremental_daily_load(spark, both_drops, output)
