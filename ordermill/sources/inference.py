"""Infer a dataset's schema from its CSV files and read the files with that schema."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.parsing import (
    split_csv_fields,
    is_missing,
    is_number,
    try_parse,
    unescape_field,
)
from ordermill.operators.conversion import filter_without_pushdown
from ordermill.schemas import BIGINT
from ordermill.sources.csv import extract_fields_by_name, parse_headers
from ordermill.sources.landing import Delivery
from ordermill.storage.scratch import collect_small

# Inferred column types, from narrowest to widest.
KINDS = ("integer", "number", "text")

MAX_DECIMAL_DIGITS = 38

_MANTISSA = "split(value, '[eE]')[0]"
_EXPONENT = "coalesce(try_cast(get(split(value, '[eE]'), 1) as double), 0)"
_DIGITS = (
    f"""case kind when 0 then length(ltrim('-0', value))
                  when 1 then length(ltrim('-0', split_part({_MANTISSA}, '.', 1))) + {_EXPONENT}
        end as whole""",
    f"if(kind = 1, length(split_part({_MANTISSA}, '.', 2)) - {_EXPONENT}, 0) as scale",
)


@dataclass(frozen=True)
class InferredColumn:
    column_name: str
    inferred_kind: str
    row_count: int
    null_count: int
    stored_as: str


def _get_valid_headers(delivery: Delivery) -> DataFrame:
    """Return the headers whose column names are all non-empty and unique."""
    is_valid = (
        "not array_contains(names, '') and size(array_distinct(names)) = size(names)"
    )
    return filter_without_pushdown(parse_headers(delivery), is_valid)


def infer_columns(delivery: Delivery) -> list[InferredColumn]:
    """Infer the narrowest type that fits all values of each column, in header order.

    All values are scanned, because a single non-numeric value in any file makes a column text.
    Values are aggregated by field position first, so only the aggregates are joined to the headers.
    """
    file_key = ["drop_date", "file_name"]
    kind_expr = f"""case when {try_parse("value", BIGINT)} is not null then 0
                    when {is_number("value")} then 1
                    when not {is_missing("value")} then 2 end as kind"""
    position_stats = (
        delivery.lines.selectExpr(*file_key, f"{split_csv_fields('line')} as fields")
        .selectExpr(
            *file_key,
            "size(fields) as width",
            "posexplode_outer(fields) as (index, field)",
        )
        .selectExpr("*", "trim(field) as value")
        .selectExpr("*", kind_expr)
        .selectExpr("*", *_DIGITS)
        .groupBy(*file_key, "width", "index")
        .agg(
            F.expr("count(*) as lines"),
            F.expr("count(kind) as filled"),
            *(F.max(name).alias(name) for name in ("kind", "whole", "scale")),
        )
    )
    column_stats = collect_small(
        _get_valid_headers(delivery)
        .selectExpr(
            *file_key, "size(names) as width", "posexplode(names) as (index, name)"
        )
        .join(position_stats, [*file_key, "width", "index"], "left")
        .groupBy("name")
        .agg(
            F.expr("min(index) as position"),
            F.expr("coalesce(sum(if(index = 0, lines, 0)), 0) as rows_started"),
            F.expr("coalesce(sum(filled), 0) as filled"),
            F.expr("coalesce(max(kind), 2) as kind"),
            F.expr("greatest(max(whole), 1) as whole"),
            F.expr("greatest(max(scale), 0) as scale"),
        )
    )
    row_count = sum(stats["rows_started"] for stats in column_stats)
    return [
        InferredColumn(
            c["name"],
            KINDS[c["kind"]],
            row_count,
            row_count - c["filled"],
            _get_storage_type(c),
        )
        for c in sorted(
            column_stats, key=lambda stats: (stats["position"], stats["name"])
        )
    ]


def _get_storage_type(stats: dict) -> str:
    """Return a column's SQL type. Non-integer numbers use a lossless decimal, or string if none fits."""
    kind = KINDS[stats["kind"]]
    precision = stats["whole"] + stats["scale"]
    if kind == "number" and precision <= MAX_DECIMAL_DIGITS:
        return f"decimal({precision:.0f},{stats['scale']:.0f})"
    return "bigint" if kind == "integer" else "string"


def read_inferred(delivery: Delivery, columns: Sequence[InferredColumn]) -> DataFrame:
    """Read lines that match their header into ``columns``. Columns missing from a file are null."""
    column_mapping = {
        f"c{index}": column.column_name for index, column in enumerate(columns)
    }
    raw_fields = extract_fields_by_name(
        delivery, _get_valid_headers(delivery), column_mapping
    )
    cast_exprs = (
        f"cast(if({is_missing(alias)}, null, {alias}) as {column.stored_as})"
        for alias, column in zip(column_mapping, columns)
    )
    return (
        filter_without_pushdown(raw_fields, "reason is null")
        .selectExpr(
            *(f"trim({unescape_field(alias)}) as {alias}" for alias in column_mapping)
        )
        .selectExpr(*cast_exprs)
        .toDF(*_resolve_case_collisions(list(column_mapping.values())))
    )


def _resolve_case_collisions(names: Sequence[str]) -> list[str]:
    """Append underscores to later colliding names, since Spark can't store both ``ID`` and ``id``."""
    resolved_names: dict[str, str] = {}
    for name in names:
        while name.lower() in resolved_names:
            name += "_"
        resolved_names[name.lower()] = name
    return list(resolved_names.values())
