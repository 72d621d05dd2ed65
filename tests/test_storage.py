"""Tests for table consistency under failed and repeated writes, and for scratch storage."""

import random
from pathlib import Path

import pytest

from ordermill.jobs.changes import merge_order_changes
from ordermill.jobs.layout import compact_appended_tables, serve_facts_by_name
from ordermill.schemas import AGG_SHIPMENTS, FACT_REVIEWS
from ordermill.sources.tables import Inputs, MissingInputError
from ordermill.storage import scratch, table
from ordermill.storage.table import Table
from ordermill.storage.warehouse import Warehouse
from tests.support.compare import assert_same_rows
from tests.support.failures import stopped_before_commit_of
from tests.support.tables import change_row, order, write_tables


def reviews(spark, rows):
    records = [dict(zip(FACT_REVIEWS.columns, row)) for row in rows]
    return scratch.create_local_df(spark, records, FACT_REVIEWS.schema).coalesce(1)


def test_failed_write_leaves_table_unchanged(spark, output):
    Table(spark, output).replace(reviews(spark, [(1, 5)]))
    failing_df = spark.range(9).selectExpr(
        "if(id < 8, id, raise_error('halfway')) as id"
    )
    with pytest.raises(Exception, match="halfway"):
        Table(spark, output).replace(failing_df)
    assert Table(spark, output).read().collect() == [(1, 5)]


def test_replacing_table_from_itself_preserves_reader_snapshot(spark, output):
    reviews_table = Table(spark, output)
    reviews_table.replace(reviews(spark, [(1, 4)]))
    snapshot_df = reviews_table.read()
    snapshot_folders = reviews_table.data_folders
    reviews_table.replace(snapshot_df.selectExpr("product_id", "review + 1 as review"))
    assert (snapshot_df.collect(), reviews_table.read().collect()) == (
        [(1, 4)],
        [(1, 5)],
    )
    assert reviews_table.superseded_folders() == snapshot_folders


def test_second_concurrent_writer_fails(spark, output):
    first_writer = Table(spark, output)
    second_writer = Table(spark, output)
    first_writer.append(reviews(spark, [(1, 5)]))
    with pytest.raises(FileExistsError):
        second_writer.append(reviews(spark, [(2, 5)]))
    assert Table(spark, output).read().collect() == [(1, 5)]


@pytest.mark.parametrize(
    "setting, value", [("MAX_UPDATE_FOLDERS", 2), ("MIN_REWRITE_BYTES", 3000)]
)
def test_upserts_and_deletes_match_dict_semantics(
    spark, output, monkeypatch, setting, value
):
    monkeypatch.setattr(table, setting, value)
    rng, expected = random.Random(0), {}
    for _ in range(7):
        batch = {rng.randrange(8): rng.choice([None, 0, 1, 2]) for _ in range(4)}
        batch_df = reviews(spark, batch.items())
        Table(spark, output).upsert(batch_df, ["product_id"], deleted="review <=> 0")
        expected = {
            key: rating for key, rating in (expected | batch).items() if rating != 0
        }
        assert_same_rows(Table(spark, output).read().collect(), expected.items())
    assert len(Table(spark, output).data_folders) <= 3


def test_has_batch_detects_last_batch_and_rejects_older_batch(spark, output):
    Table(spark, output).append(reviews(spark, [(1, 5)]), {"batch": 3})
    assert [Table(spark, output).has_batch(batch_id) for batch_id in (3, 4)] == [
        True,
        False,
    ]
    with pytest.raises(ValueError, match="checkpoint"):
        Table(spark, output).has_batch(0)


def test_only_replace_clears_progress_of_other_jobs(spark, output):
    reviews_table = Table(spark, output)
    df = reviews(spark, [(1, 5)])
    reviews_table.append(df, {"batch": 3})
    reviews_table.upsert(df, ["product_id"], {"feed": 1})
    reviews_table.upsert(df, ["product_id"])
    assert Table(spark, output).progress == {"batch": 3, "feed": 1}
    reviews_table.replace(df)
    assert Table(spark, output).progress == {}


def test_compaction_rewrites_only_small_files_and_recovers_from_interruption(
    spark, output
):
    def list_data_files() -> set[str]:
        return set(Warehouse(spark, output).table("feed").read().inputFiles())

    feed_table = Warehouse(spark, output).table("feed")
    ids_df = spark.range(20_000, numPartitions=1).union(spark.range(7, numPartitions=7))
    feed_table.append(ids_df.toDF("change_id"))
    feed_table.append(spark.range(3).toDF("change_id"), {"batch": 1})
    files_before = list_data_files()
    with stopped_before_commit_of("feed"):
        compact_appended_tables(spark, output, 100_000)
    assert list_data_files() == files_before
    change_id_sum = sum(range(20_000)) + 21 + 3
    (report,) = compact_appended_tables(spark, output, 100_000).collect()
    assert report[:6] == ("feed", 20_010, 0, change_id_sum, len(files_before), 2)
    files_after = list_data_files()
    assert files_after & files_before == {
        max(files_before, key=lambda uri: Path.from_uri(uri).stat().st_size)
    }
    compact_appended_tables(spark, output, 100_000)
    feed_table = Warehouse(spark, output).table("feed")
    assert list_data_files() == files_after and feed_table.has_batch(1)
    superseded = tuple(
        Path.from_uri(uri).as_uri() for uri in feed_table.superseded_folders()
    )
    assert {
        uri for uri in files_before | files_after if uri.startswith(superseded)
    } == files_before - files_after
    (report,) = compact_appended_tables(spark, output).collect()
    assert report[:6] == ("feed", 20_010, 0, change_id_sum, 2, 1)


def test_appends_periodically_compact_small_files(spark, output, monkeypatch):
    monkeypatch.setattr(table, "APPENDS_PER_MERGE", 3)
    for _ in range(7):
        Table(spark, output).append(reviews(spark, [(1, None)]))
        assert len(Table(spark, output).data_folders) < 3
    assert Table(spark, output).read().collect() == [(1, None)] * 7


def test_served_facts_reflect_only_committed_merges(spark, source, output):
    def query_served_orders() -> list[tuple]:
        return (
            spark.newSession()
            .sql("SELECT order_id, quantity FROM bi.fact_orders")
            .collect()
        )

    write_tables(
        source, fact_orders=[order(1, None)] * 2, fact_reviews=[], order_changes=[]
    )
    write_tables(source, fact_shipment_deliveries=[], shipment_changes=[])
    serve_facts_by_name(spark, source, output, "bi")
    write_tables(
        source, order_changes=[change_row(1, "2022-09-06", order(1, None, quantity=4))]
    )
    with stopped_before_commit_of("fact_orders"):
        merge_order_changes(spark, source, output)
    assert query_served_orders() == [(1, 1), (1, 1)]
    merge_order_changes(spark, source, output)
    assert query_served_orders() == [(1, 4)]
    with pytest.raises(ValueError, match="trial run"):
        serve_facts_by_name(spark, source, database="bi")


def test_inputs_read_from_first_folder_containing_table(spark, source, output):
    write_tables(source, fact_reviews=[(1, 1)], dim_products=[(1, "Lamp")])
    Warehouse(spark, output).save("fact_reviews", reviews(spark, [(2, 2)]))
    inputs = Inputs(spark, [output, source])
    assert (inputs.reviews.collect(), inputs.products.collect()) == (
        [(2, 2)],
        [(1, "Lamp")],
    )
    with pytest.raises(MissingInputError, match="dim_dates"):
        inputs.dates.collect()


def test_tables_can_be_queried_in_sql(spark, output):
    warehouse = Warehouse(spark, output)
    warehouse.save("stars", reviews(spark, [(1, 1), (2, 2)]))
    warehouse.table("stars").upsert(reviews(spark, [(1, 5)]), ["product_id"])
    warehouse.create_views()
    assert spark.sql("SELECT sum(review) FROM stars").collect() == [(7,)]


def test_outputs_with_same_name_cannot_share_database(spark, tmp_path, caplog):
    first_warehouse, second_warehouse = (
        Warehouse(spark, str(tmp_path / team / "twin")) for team in "ab"
    )
    first_warehouse.save_report(AGG_SHIPMENTS, [])
    with pytest.raises(ValueError, match="twin_analytics already belongs"):
        second_warehouse.save_report(AGG_SHIPMENTS, [])
    for rating, warehouse in enumerate([first_warehouse, second_warehouse]):
        warehouse.save("fact_reviews", reviews(spark, [(1, rating)]))
    assert spark.table("twin_staging.fact_reviews").collect() == [(1, 0)]
    assert "fact_reviews is written, but not readable by name" in caplog.text


def test_folder_names_are_not_treated_as_glob_patterns(spark, tmp_path):
    folder = tmp_path / "shop [1] {a,b} it's"
    folder.mkdir()
    write_tables(folder, fact_reviews=[(1, 1)])
    saved_df = Warehouse(spark, str(folder)).save(
        "fact_reviews", Inputs(spark, folder).reviews
    )
    assert saved_df.collect() == [(1, 1)]


def test_scratch_uses_checkpoint_dir_and_scope_deletes_only_its_own_files(spark):
    def materialize_to_files(df) -> list[Path]:
        return [Path.from_uri(uri) for uri in scratch.materialize(df).inputFiles()]

    unscoped_files = materialize_to_files(spark.range(1))
    with scratch.scratch_scope(spark):
        scoped_files = materialize_to_files(spark.range(1))
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        file.is_relative_to(checkpoint_dir) for file in unscoped_files + scoped_files
    )
    assert all(file.exists() for file in unscoped_files) and not any(
        file.exists() for file in scoped_files
    )


def test_collect_small_raises_over_limit_instead_of_truncating(spark, monkeypatch):
    monkeypatch.setattr(scratch, "MAX_COLLECTED_ROWS", 3)
    assert len(scratch.collect_small(spark.range(3))) == 3
    with pytest.raises(ValueError, match="at most 3"):
        scratch.collect_small(spark.range(4))
