"""Tests for loading files from a landing folder on disk. The malformed lines are synthetic."""

import gzip
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from ordermill.jobs import deliveries, loads, staging
from ordermill.operators.constraints import ConstraintError
from ordermill.schemas import DATASETS
from ordermill.sources.landing import LandingFolder
from ordermill.sources.tables import Inputs, MissingInputError
from ordermill.storage.warehouse import Warehouse
from tests.support.compare import assert_same_rows
from tests.support.tables import (
    ORDER_HEADER,
    REVIEW_HEADER,
    SHIPMENT_HEADER,
    shipment,
    write_files,
    write_tables,
)

DROP_DATE = date(2022, 9, 1)


def collect_table(spark, output: str, table: str, *columns: str) -> list:
    return (
        Warehouse(spark, output).table(table).read().select(*columns or "*").collect()
    )


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_line_numbers_are_preserved_across_input_splits(
    spark, source, configure, ending
):
    configure("spark.sql.files.maxPartitionBytes", 300)
    lines = [
        "\ufeffhead",
        *("" if n % 7 == 0 else f"ü{n}" * (n % 90) for n in range(2, 120)),
    ]
    write_files(
        source, {f"orders/{DROP_DATE}/{name}.csv": lines for name in "ab"}, ending
    )
    delivery = LandingFolder(spark, source).read()
    expected = [
        (line_no, line) for line_no, line in enumerate(lines, 1) if line and line_no > 1
    ]
    assert_same_rows(delivery.lines.select("line_no", "line").collect(), expected * 2)
    assert [row.header for row in delivery.headers.collect()] == ["head"] * 2


def test_columns_are_resolved_by_name_and_malformed_lines_are_quarantined(
    spark, source, output
):
    write_files(
        source / f"shipment_deliveries/{DROP_DATE}",
        {
            "moved.csv": [
                'note,"delivery_date",shipment_date,order_id,shipment_id',
                '"fragile, ""glass""",NA," 2022-08-30 10:00:00 ",7,1',
                "",
                ",,30/08/2022,7,2",
                ",,soon,,3",
                ",,7,4",
            ],
            "short.csv": ["shipment_id,order_id", "5,7"],
        },
    )
    for _ in range(2):
        fact_df = loads.load_fact_shipments(spark, source, output)
        assert fact_df.collect() == [shipment(1, 7, "2022-08-30 10:00")]
    reject_columns = ["file_name", "line_no", "reason", "bad_column", "line"]
    assert sorted(
        collect_table(spark, output, "rejected_shipment_deliveries", *reject_columns)
    ) == [
        ("moved.csv", 4, "value", "shipment_date", ",,30/08/2022,7,2"),
        ("moved.csv", 5, "value", "order_id", ",,soon,,3"),
        ("moved.csv", 6, "shape", None, ",,7,4"),
        ("short.csv", 2, "header", None, "5,7"),
    ]


def test_flat_folders_and_compressed_files_are_read(spark, source):
    write_files(
        source,
        {"shipments_deliveries.csv": [SHIPMENT_HEADER, "1,2,,"], "read.me": ["x"]},
    )
    (source / "reviews.csv.gz").write_bytes(gzip.compress(b"review,product_id\n4,9"))
    assert loads.load_fact_shipments(spark, source).collect() == [shipment(1, 2)]
    assert loads.load_fact_reviews(spark, source).collect() == [(9, 4)]
    with pytest.raises(MissingInputError, match="orders"):
        loads.load_fact_orders(spark, source)


def test_unexpected_file_path_raises_error(spark, source):
    write_files(source, {"reviews/yesterday/a.csv": [REVIEW_HEADER, "1,5"]})
    with pytest.raises(ValueError, match="reviews/yesterday/a.csv"):
        loads.load_fact_reviews(spark, source)


def test_every_csv_file_is_loaded_or_logged_as_skipped(spark, source, caplog):
    loaded = ["reviews.csv", "reviews_2.csv", "Reviews.csv", "reviews (1).CSV"]
    skipped = [
        "_reviews.csv",
        ".reviews.csv",
        "ratings.csv",
        "review/a.csv",
        "_old/reviews.csv",
    ]
    write_files(source, dict.fromkeys(loaded + skipped, [REVIEW_HEADER, "1,5"]))
    assert loads.load_fact_reviews(spark, source).count() == len(loaded)
    logged_paths = {
        message.partition(" is not loaded")[0] for message in caplog.messages
    }
    assert logged_paths == {*skipped[:-1], "_old"}


def test_load_preserves_session_config(spark, source):
    session = spark.newSession()
    session.conf.unset("spark.sql.files.minPartitionNum")
    conf_before = session.conf.getAll
    loads.load_fact_reviews(
        session, write_files(source, {"reviews.csv": [REVIEW_HEADER, "1,5"]})
    )
    assert session.conf.getAll == conf_before


def test_manifest_reports_missing_and_empty_inputs(spark, source, caplog):
    files = {
        "orders/a.csv": [ORDER_HEADER, "?"],
        "orders/b.csv": [],
        "reviews/a.csv": ["head", ""],
    }
    write_files(
        source,
        {name.replace("/", f"/{DROP_DATE}/"): lines for name, lines in files.items()},
    )
    assert sorted(deliveries.input_manifest(spark, source).collect()) == [
        (DROP_DATE, "orders", 2, 1, 1, "ok", False),
        (DROP_DATE, "reviews", 1, 0, 1, "empty", False),
        (DROP_DATE, "shipment_deliveries", 0, 0, 0, "missing", False),
    ]
    assert (
        "reviews is empty" in caplog.text
        and "shipment_deliveries is missing" in caplog.text
    )


def test_schema_inference_uses_narrowest_compatible_types(spark, source, output):
    files = {
        "gifts/a.csv": ["id,unit price,ID,a.b", '1,2," say ""hi"" ",NA', "1,2"],
        "gifts/b.csv": ["unit price,id", "1e3,NULL"],
        "gifts/c.csv": ["id,id", "x,y"],
    }
    loads.inferred_schema_load(spark, write_files(source, files), output)
    gifts_df = Warehouse(spark, output).table("inferred_gifts").read()
    types = {
        "id": "bigint",
        "unit price": "decimal(4,0)",
        "ID_": "string",
        "a.b": "string",
    }
    assert gifts_df.dtypes == list(types.items())
    assert_same_rows(
        gifts_df.collect(), [(1, 2.0, 'say "hi"', None), (None, 1000.0, None, None)]
    )


def test_schema_inference_preserves_numeric_precision(spark, source, output):
    lines = ["id,tiny,huge", f"{10**22 + 1},-1.5e-3,1e999", f"{10**22 + 2},007.25,2"]
    loads.inferred_schema_load(spark, write_files(source, {"gifts.csv": lines}), output)
    assert sorted(collect_table(spark, output, "inferred_gifts")) == [
        (10**22 + 1, Decimal("-0.0015"), "1e999"),
        (10**22 + 2, Decimal("7.25"), "2"),
    ]


def test_repeated_staging_load_appends_duplicates_and_continues_id_sequence(
    spark, source, output
):
    too_precise = "0." + "1" * 19
    too_large = "1234567890" * 4
    overflow_line = f"1,2,,3,{too_precise},4,{too_large}"
    files = {
        "orders.csv": ["any,header", "1,2, soon ,3,0.10,4,", overflow_line, "x,,,,,,"],
        "reviews.csv": [REVIEW_HEADER, '7,"5, ""great"""', ",", "1,2,3"],
    }
    for _ in range(2):
        staging.staging_copy_load(spark, write_files(source, files), output)
    database = f"{Path(output).name}_staging"
    reviews = [
        (1, 7, '5, "great"'),
        (2, None, None),
        (3, 7, '5, "great"'),
        (4, None, None),
    ]
    assert sorted(spark.table(f"{database}.staging_reviews").collect()) == reviews
    orders_df = spark.table(f"{database}.staging_orders")
    normal = (1, 2, " soon ", 3, Decimal("0.1"), 4, None, None, None)
    overflow = (
        1,
        2,
        None,
        3,
        Decimal(too_precise[:-1]),
        4,
        None,
        too_precise,
        too_large,
    )
    assert orders_df.orderBy("order_date").collect() == [
        overflow,
        overflow,
        normal,
        normal,
    ]
    assert spark.table(f"{database}.staging_shipment_deliveries").isEmpty()
    rejected_rows = collect_table(spark, output, "refused_orders", "line_no", "reason")
    assert_same_rows(rejected_rows, [(4, "value")] * 2)


def test_review_append_fails_if_target_has_duplicate_ids(spark, source, output):
    write_tables(source, staging_reviews=[(1, 7, "5"), (1, 8, "4")])
    write_files(source, {"reviews.csv": [REVIEW_HEADER, "9,3"]})
    with pytest.raises(ConstraintError, match="review_id 1"):
        staging.append_reviews_with_serial_ids(spark, source, output)
    assert spark.table(f"{Path(output).name}_staging.staging_reviews").count() == 2


def test_staged_row_with_unparseable_date_is_quarantined_unchanged(
    spark, source, output
):
    rows = [
        (1, 7, " 2022-01-02", "NULL"),
        (1, 7, "2022-01-02 00:00:00", ""),
        (2, 7, "", "null "),
    ]
    write_tables(source, staging_shipment_deliveries=[*rows, (None, 7, "", "")])
    fact_df = staging.promote_staged_shipments(spark, source, output)
    assert fact_df.collect() == [(1, 7, datetime(2022, 1, 2), None, 2)]
    assert_same_rows(
        collect_table(spark, output, "rejected_staging_shipment_deliveries"),
        [
            (*rows[2], "delivery_date is unreadable"),
            (None, 7, "", "", "shipment_id is missing"),
        ],
    )


def test_promotion_accounts_for_every_staged_row(spark, awkward_shop, output):
    staging.promote_staged_orders(spark, awkward_shop, output)
    staging.promote_staged_reviews(spark, awkward_shop, output)
    staging.promote_staged_shipments(spark, awkward_shop, output)
    for dataset in DATASETS:
        fact_rows = [
            row.asDict() for row in collect_table(spark, output, dataset.fact.name)
        ]
        rejected_rows = collect_table(spark, output, f"rejected_{dataset.staging.name}")
        staged_count = Inputs(spark, awkward_shop).read(dataset.staging).count()
        assert (
            sum(row.get("copies", 1) for row in fact_rows) + len(rejected_rows)
            == staged_count
        )
