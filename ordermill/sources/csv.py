"""Parse delivered CSV lines into a declared schema, by column name or by position.

Both readers return every data line with a rejection ``reason`` that is null for valid lines, so a
file's accepted and rejected counts always add up to its total.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.parsing import (
    split_csv_fields,
    fits_exactly,
    is_decimal,
    try_parse,
    unescape_field,
)
from ordermill.operators.conversion import (
    typed_column_exprs,
    filter_without_pushdown,
    with_typed_values,
)
from ordermill.operators.joins import broadcast_if_small
from ordermill.schemas import EXACT_DECIMAL, TEXT, Dataset
from ordermill.sources.landing import FILE_KEY, FILE_ROW_WIDTH, Delivery

LINE_KEY = [*FILE_KEY, "line_no"]
ARRIVAL_ORDER = ["drop_date", "file_name", "line_no"]
REJECT_COLUMNS = [*LINE_KEY, "reason", "bad_column", "line"]

_LINE_IF_REJECTED = "if(reason is null, null, line) as line"


def parse_headers(delivery: Delivery) -> DataFrame:
    """Parse each non-empty file's header into ``names``; null if the header is empty or malformed."""
    names_expr = (
        f"transform({split_csv_fields('header')}, name -> {unescape_field('name')})"
    )
    return delivery.headers.selectExpr(
        *FILE_KEY, f"if(header = '', null, {names_expr}) as names"
    )


def extract_fields_by_name(
    delivery: Delivery, headers: DataFrame, column_mapping: Mapping[str, str]
) -> DataFrame:
    """Extract fields from the data lines using a mapping from output column to header name.

    ``reason`` is ``header`` if the line's file isn't in ``headers``, and ``shape`` if the line is
    malformed or its field count differs from the header's.
    """
    layouts = headers.withColumn(
        "wanted", F.lit(list(column_mapping.values()))
    ).selectExpr(
        *FILE_KEY,
        "size(names) as width",
        "transform(wanted, name -> int(array_position(names, name)) - 1) as indexes",
    )
    reason_expr = """case when width is null then 'header'
                     when fields is null or size(fields) != width then 'shape' end as reason"""
    # The lambda acts as a whole-stage codegen boundary. In a single generated method, splitting and
    # casting would be too large for the JVM to JIT-compile and would run three times slower.
    selected_fields_expr = "transform(indexes, index -> get(fields, index)) as fields"
    layouts = broadcast_if_small(layouts, delivery.file_count, FILE_ROW_WIDTH)
    return (
        delivery.lines.join(layouts, FILE_KEY, "left")
        .selectExpr("*", f"{split_csv_fields('line')} as fields")
        .selectExpr(*LINE_KEY, "line", reason_expr, selected_fields_expr)
        .selectExpr(*LINE_KEY, "line", "reason", *_field_exprs(column_mapping))
    )


def _field_exprs(columns: Iterable[str]) -> list[str]:
    return [f"get(fields, {index}) as {column}" for index, column in enumerate(columns)]


def read_by_name(delivery: Delivery, dataset: Dataset) -> DataFrame:
    """Read the fact table's columns, resolving them by name from each file's header.

    ``reason`` is ``header`` if the header doesn't contain each column exactly once, ``shape`` if
    the line is malformed or has the wrong field count, and ``value`` if ``bad_column`` is
    unparseable or missing.
    """
    columns = dataset.fact.columns
    has_each_column_once = " and ".join(
        f"size(filter(names, name -> name = '{c}')) = 1" for c in columns
    )
    headers = filter_without_pushdown(parse_headers(delivery), has_each_column_once)
    raw_fields = extract_fields_by_name(
        delivery, headers, {column: column for column in columns}
    )
    return (
        with_typed_values(raw_fields, dataset.fact)
        .selectExpr(
            *LINE_KEY,
            *typed_column_exprs(dataset.fact),
            "coalesce(reason, if(bad_column is null, null, 'value')) as reason",
            "if(reason is null, bad_column, null) as bad_column",
            "line",
        )
        .selectExpr(*LINE_KEY, *columns, "reason", "bad_column", _LINE_IF_REJECTED)
    )


def read_by_position(delivery: Delivery, dataset: Dataset) -> DataFrame:
    """Read the staging table's columns in their standard order, ignoring the header.

    Only empty fields are read as null, and strings are left unchanged. ``reason`` is ``shape`` or
    ``value`` for a rejected line. A price with more digits than a Spark decimal can hold is rounded
    or set to null. Its full value is kept in the column named by ``get_exact_decimal_columns``,
    which is null for all other prices.
    """
    columns = dataset.fact.columns
    staging = dataset.staging
    exact_columns = get_exact_decimal_columns(dataset)
    cast_exprs = []
    reject_clauses = []
    exact_exprs = []
    for name in columns:
        data_type = staging.schema[name].dataType
        trimmed = f"trim({name})"
        cast_exprs.append(
            f"{name if data_type == TEXT else try_parse(trimmed, data_type)} as typed_{name}"
        )
        if name in staging.limits:
            reject_clauses.append(
                f"when length({name}) > {staging.limits[name].high} then '{name}'"
            )
        elif data_type == EXACT_DECIMAL:
            reject_clauses.append(
                f"when typed_{name} is null and not {is_decimal(trimmed)} then '{name}'"
            )
            exact_exprs.append(
                f"if({fits_exactly(trimmed, data_type)}, null, {trimmed}) as {exact_columns[name]}"
            )
        elif data_type != TEXT:
            reject_clauses.append(
                f"when typed_{name} is null and {name} is not null then '{name}'"
            )
    fields_expr = f"transform({split_csv_fields('line')}, f -> if(f = '', null, {unescape_field('f')})) as fields"
    has_shape_expr = f"coalesce(size(fields) = {len(columns)}, false) as has_shape"
    reason_expr = """case when not has_shape then 'shape'
                     when bad_column is not null then 'value' end as reason"""
    output_exprs = [*typed_column_exprs(dataset.fact), *exact_exprs]
    return (
        delivery.lines.selectExpr("*", fields_expr)
        .selectExpr(*LINE_KEY, "line", has_shape_expr, *_field_exprs(columns))
        .selectExpr("*", *cast_exprs)
        .selectExpr(
            "*",
            f"if(has_shape, case {' '.join(reject_clauses)} end, null) as bad_column",
        )
        .selectExpr("*", reason_expr)
        .selectExpr(*LINE_KEY, *output_exprs, "reason", "bad_column", _LINE_IF_REJECTED)
    )


def get_exact_decimal_columns(dataset: Dataset) -> dict[str, str]:
    """Map each staging decimal column to the column that stores values it can't represent exactly."""
    return {
        f.name: f"{f.name}_exact"
        for f in dataset.staging.schema
        if f.dataType == EXACT_DECIMAL
    }


def select_accepted_rows(parsed_lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` from the valid rows of already cached or written ``read_by_name`` output."""
    return parsed_lines.filter("reason is null").select(*columns)


def staged(parsed_lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` from the ``read_by_position`` rows that are accepted for staging."""
    return filter_without_pushdown(parsed_lines, "reason is null").select(*columns)


def select_rejected_rows(parsed_lines: DataFrame) -> DataFrame:
    """Select the rows to quarantine from ``read_by_name`` or ``read_by_position`` output."""
    return filter_without_pushdown(
        parsed_lines.select(REJECT_COLUMNS), "reason is not null"
    )
