"""Tests for strict parsing of CSV fields and typed values. The malformed inputs are synthetic."""

import csv
import itertools
from datetime import datetime
from decimal import Decimal

import pytest

from ordermill.functions import parsing
from ordermill.schemas import (
    BIGINT,
    DOUBLE,
    EXACT_DECIMAL,
    INT,
    TEXT,
    TIMESTAMP,
    struct_of,
)
from ordermill.storage.scratch import create_local_df

FIELDS_EXPR = f"transform({parsing.split_csv_fields('text')}, field -> {parsing.unescape_field('field')})"


def evaluate(spark, expression: str, texts) -> dict:
    df = create_local_df(
        spark, [{"text": text} for text in texts], struct_of(text=TEXT)
    )
    return dict(df.selectExpr("text", expression).collect())


def parse_fields_strictly(line: str) -> list[str] | None:
    """Return the CSV fields, or None if no valid quoting of them reproduces the line exactly."""
    fields = next(csv.reader([line])) or [""]
    quoting_options = (
        [
            '"' + field.replace('"', '""') + '"',
            *([] if set(field) & set('",') else [field]),
        ]
        for field in fields
    )
    return (
        fields if line in map(",".join, itertools.product(*quoting_options)) else None
    )


def test_csv_split_matches_strict_parser_for_all_short_lines(spark):
    lines = [
        "".join(chars)
        for length in range(7)
        for chars in itertools.product('a", ', repeat=length)
    ]
    assert evaluate(spark, FIELDS_EXPR, lines) == {
        line: parse_fields_strictly(line) for line in lines
    }


def test_long_fields_and_lines_are_not_truncated(spark):
    long_line = '"' + 'é,""' * 50_000 + '",1'
    wide_line = ",".join(['"x"'] * 50_000)
    expected = {
        long_line: ['é,"' * 50_000, "1"],
        wide_line: ["x"] * 50_000,
        long_line[1:]: None,
    }
    assert evaluate(spark, FIELDS_EXPR, expected) == expected


@pytest.mark.parametrize(
    "kind, readable, unreadable",
    [
        (
            INT,
            {"007": 7, "-2147483648": -(2**31)},
            ["2147483648", "+7", "4.5", "4.", "٣", "7\n"],
        ),
        (
            BIGINT,
            {str(2**63 - 1): 2**63 - 1, "0" * 30 + "1": 1},
            [str(2**63), "1e3", "-", ""],
        ),
        (
            DOUBLE,
            {"-1.50": -1.5, "1" + "0" * 308: 1e308},
            ["9" * 309, ".5", "1.", "NaN", "1d"],
        ),
        (EXACT_DECIMAL, {"0.1": Decimal("0.1")}, ["1,299.00", "1e3"]),
        (
            TIMESTAMP,
            {
                "2020-02-29": datetime(2020, 2, 29),
                "0001-01-01 23:59:00": datetime(1, 1, 1, 23, 59),
            },
            [
                "2021-02-29",
                "2021-3-4",
                "2021",
                "2021-03-04T10:00:00",
                "2021-03-04 24:00:00",
            ],
        ),
    ],
    ids=["int", "bigint", "double", "decimal", "timestamp"],
)
def test_try_parse_accepts_only_strictly_valid_values(
    spark, kind, readable, unreadable
):
    expected = readable | dict.fromkeys(unreadable)
    assert evaluate(spark, parsing.try_parse("text", kind), expected) == expected
