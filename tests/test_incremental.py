"""Jobs that keep state reach the same result however their input is cut or they are stopped."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from ordermill import jobs, streaming
from ordermill.jobs.changes import (
    merge_order_changes,
    refresh_order_months,
    shipment_version_history,
)
from ordermill.jobs.holidays import extend_dim_dates
from ordermill.jobs.running_counts import incremental_agg_shipments
from ordermill.plain_sql import load_job_sql
from ordermill.settings import Pace
from ordermill.sources.tables import MissingInputError
from ordermill.storage.warehouse import Warehouse
from ordermill.streaming import changes, totals
from ordermill.streaming.landing import stream_new_files
from tests.support import made_up
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.failures import stopped_before_commit_of
from tests.support.tables import change_row, order, shipment, write_files, write_tables

STATEMENTS = load_job_sql(jobs, streaming)
TABLES = made_up.tables(rows=400)
FEEDS = ["order_changes", "shipment_changes"]


def write_tables_except(source, growing: list[str]) -> None:
    write_tables(
        source, **{name: rows for name, rows in TABLES.items() if name not in growing}
    )


def write_drop(source, day: int) -> None:
    write_tables(
        source, **{feed: [r for r in TABLES[feed] if r[1].day == day] for feed in FEEDS}
    )


@pytest.mark.parametrize(
    "job, growing, table",
    [
        (changes.stream_shipment_upsert, FEEDS, "fact_shipment_deliveries"),
        (changes.stream_order_dedupe, FEEDS, "distinct_order_changes"),
        (changes.stream_late_shipments, FEEDS, "late_shipments"),
        (totals.stream_review_scores, ["fact_reviews"], "review_scores"),
        (totals.stream_daily_order_totals, ["fact_orders"], "daily_order_totals"),
    ],
)
def test_stream_in_several_runs_and_batches_with_a_stop(
    spark, source, output, job, growing, table
):
    def arrive(part: int) -> None:
        write_tables(source, **{name: TABLES[name][part::3] for name in growing})

    write_tables_except(source, growing)
    arrive(0)
    assert_matches_sql(job(spark, source, output), STATEMENTS[job.__name__], source)
    arrive(1)
    arrive(2)
    with stopped_before_commit_of(table):
        job(spark, source, output, pace=Pace(files_per_batch=1))
    for _ in range(2):
        result = job(spark, source, output, pace=Pace(files_per_batch=1))
        assert_matches_sql(result, STATEMENTS[job.__name__], source)


def test_a_shipment_waits_for_its_order_and_leaves_the_list_when_corrected(
    spark, source, output
):
    def late_after(**feeds) -> list[int]:
        late = changes.stream_late_shipments(
            spark, write_tables(source, **feeds), output
        )
        return [row.days_to_ship for row in late.collect()]

    parcel = change_row(1, "2022-09-06", shipment(1, 1, "2022-09-06"))
    assert late_after(shipment_changes=[parcel], order_changes=[]) == []
    assert late_after(
        order_changes=[change_row(1, "2022-09-07", order(1, "2022-08-30"))]
    ) == [7]
    assert (
        late_after(order_changes=[change_row(3, "2022-09-08", order(1, "2022-09-01"))])
        == []
    )
    assert (
        late_after(order_changes=[change_row(2, "2022-09-09", order(1, "2022-08-01"))])
        == []
    )


def test_a_watching_stream_takes_files_until_it_is_stopped(spark, source, output):
    write_tables(source, fact_reviews=[(1, 5)])
    with ThreadPoolExecutor() as pool:
        pace = Pace(watch_every="100 milliseconds")
        watching = pool.submit(totals.stream_review_scores, spark, source, output, pace)
        while not (spark.streams.active or watching.done()):
            time.sleep(0.05)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            write_tables(source, fact_reviews=[(1, 3)])
            # The first wait can end with a look for new files that began before this one came.
            query.processAllAvailable()
            query.processAllAvailable()
        finally:
            query.stop()
    assert watching.result().first()[:3] == (1, 2, 8)


def test_each_new_file_is_appended_once(spark, source, output):
    write_files(source, {"reviews/2022-09-02/a.csv": ["head", "1,5", "", "1,5"]})
    stream_new_files(spark, source, output)
    write_files(source, {"reviews/2022-09-01/a.csv": ["head", "🛒"]})
    write_files(source, {"orders/2022-09-01/a.csv": ["head"]})
    with stopped_before_commit_of("raw_lines"):
        stream_new_files(spark, source, output)
    for _ in range(2):
        assert sorted(stream_new_files(spark, source, output).collect()) == [
            ("reviews", date(2022, 9, 1), "a.csv", 1, 1),
            ("reviews", date(2022, 9, 2), "a.csv", 2, 6),
        ]


@pytest.mark.parametrize("files_per_batch", [1, 2, None])
def test_a_file_in_parts_is_taken_whole(spark, source, output, files_per_batch):
    parts = {
        "a.csv/part-0": ["head", "1", "2"],
        "a.csv/part-1": ["3"],
        "b.csv": ["head", "4"],
    }
    write_files(
        source, {f"orders/2022-09-01/{name}": lines for name, lines in parts.items()}
    )
    loaded = stream_new_files(spark, source, output, Pace(files_per_batch))
    assert sorted(row[2:4] for row in loaded.collect()) == [("a.csv", 3), ("b.csv", 1)]
    write_files(source, {"orders/2022-09-01/a.csv/part-2": ["5"]})
    with pytest.raises(
        Exception, match="loaded already: orders/2022-09-01/a.csv/part-2"
    ):
        stream_new_files(spark, source, output)


def test_a_long_backlog_is_taken_some_drops_at_a_time(
    spark, source, output, monkeypatch
):
    monkeypatch.setattr(streaming.landing, "NAMES_AT_ONCE", 2)
    names = ["1/a", "2/a", "3/a", "3/b", "3/c", "4/a"]
    write_files(
        source, {f"reviews/2022-09-0{name}.csv": ["head", "1,5"] for name in names}
    )
    assert stream_new_files(spark, source, output).count() == len(names)
    ledger = Warehouse(spark, output).table("raw_files").read().orderBy("path")
    assert [row.batch for row in ledger.collect()] == [1, 1, 2, 2, 2, 3]


def test_an_archive_is_not_taken_for_an_empty_landing_folder(spark, awkward_shop):
    with pytest.raises(MissingInputError, match="archive"):
        stream_new_files(spark, awkward_shop)


def test_shipment_counts_drop_by_drop_equal_a_recount(spark, source, output):
    write_tables_except(source, FEEDS)
    for day in (6, 7, 9):
        write_drop(source, day)
        counts = incremental_agg_shipments(spark, source, output)
    assert_matches_sql(counts, STATEMENTS["incremental_agg_shipments"], source)


def test_late_drops_and_a_lagging_feed_are_reported_on_their_own_days(
    spark, source, output
):
    write_tables_except(source, FEEDS)
    write_drop(source, 9)
    incremental_agg_shipments(spark, source, output)
    for feed in FEEDS:
        write_tables(source, **{feed: [row for row in TABLES[feed] if row[1].day == 7]})
        if feed == FEEDS[0]:
            write_drop(source, 6)
        counts = incremental_agg_shipments(spark, source, output)
        assert counts.count() == 3
        assert_matches_sql(counts, STATEMENTS["incremental_agg_shipments"], source)


def test_drops_merge_in_any_order_and_a_stopped_merge_changes_nothing(
    spark, source, output
):
    write_tables_except(source, FEEDS)
    write_drop(source, 9)
    earlier = merge_order_changes(spark, source, output).collect()
    for day in (6, 7, 6):
        write_drop(source, day)
    with stopped_before_commit_of("fact_orders"):
        merge_order_changes(spark, source, output)
    assert_same_rows(
        Warehouse(spark, output).table("fact_orders").read().collect(), earlier
    )
    for _ in range(2):
        merged = merge_order_changes(spark, source, output)
        assert_matches_sql(merged, STATEMENTS["merge_order_changes"], source)


def test_only_touched_months_are_rewritten_and_an_emptied_one_disappears(
    spark, source, output
):
    facts = [order(1, "2022-01-05"), order(2, "2022-02-05"), order(3, "2022-03-05")]
    refresh_order_months(
        spark, write_tables(source, fact_orders=facts, order_changes=[]), output
    )
    before = set(Warehouse(spark, output).table("orders_by_month").read().inputFiles())
    write_tables(
        source, order_changes=[change_row(1, "2022-09-06", order(2, None, quantity=4))]
    )
    assert sorted(refresh_order_months(spark, source, output).collect()) == [
        ("2022-01", 1, 1, 1, False),
        ("2022-02", 1, 0, 0, True),
        ("2022-03", 1, 1, 1, False),
        ("unknown", 0, 1, 4, True),
    ]
    after = set(Warehouse(spark, output).table("orders_by_month").read().inputFiles())
    assert after & before == {file for file in before if "=2022-02" not in file}
    assert not any(
        row.touched for row in refresh_order_months(spark, source, output).collect()
    )


def test_thousands_of_copies_of_a_change_make_one_version(spark, source):
    first = change_row(2**62, "2022-09-06", shipment(1, 7))
    second = change_row(2**62 + 1, "2022-09-06", shipment(1, 8))
    write_tables(source, shipment_changes=[first] * 9_000 + [second])
    assert sorted(shipment_version_history(spark, source).collect()) == [
        (1, 1, 7, None, None, 2**62, 2**62 + 1, False),
        (1, 2, 8, None, None, 2**62 + 1, None, True),
    ]


def test_the_calendar_can_be_built_from_nothing_and_is_then_complete(
    spark, source, output
):
    built = extend_dim_dates(spark, source, output, from_nothing=True)
    days_off = built.filter("year(calendar_dt) = 2021 and not working_day")
    assert (built.count(), days_off.count()) == (4018, 104 + 1)
    assert extend_dim_dates(spark, output, output).filter("is_added").isEmpty()
