"""Checks for not-null, key and range constraints, which Parquet tables don't enforce."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.joins import split_hot_keys, union_all
from ordermill.schemas import INT, INT_RANGE, TEXT, Limit, TableSpec


class ConstraintError(ValueError):
    """Raised when rows violate the constraints of their target table."""


def _aggregate_per_column(rows: DataFrame, agg_exprs: Mapping[str, str]) -> DataFrame:
    """Evaluate every column's named aggregates in one pass and return one row per column."""
    structs = ", ".join(
        f"struct('{name}' as column_name, {sql})" for name, sql in agg_exprs.items()
    )
    return rows.agg(F.expr(f"array({structs}) as figures")).selectExpr(
        "inline(figures)"
    )


def null_counts(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``row_count``, ``null_count`` and a ``passed`` flag for each column."""
    agg_exprs = {
        c: f"count(*) as row_count, count(*) - count({c}) as null_count"
        for c in columns
    }
    return _aggregate_per_column(rows, agg_exprs).withColumn(
        "passed", F.expr("null_count = 0")
    )


def limit_violations(rows: DataFrame, limits: Mapping[str, Limit]) -> DataFrame:
    """Return each column's ``checked`` and ``violations`` counts and min/max value or length."""

    def build_agg_sql(column: str, bounds: Limit) -> str:
        measure = (
            f"length({column})" if rows.schema[column].dataType == TEXT else column
        )
        return f"""count({measure}) as checked,
                   count_if({measure} not between {bounds.low} and {bounds.high}) as violations,
                   bigint(min({measure})) as min_measure, bigint(max({measure})) as max_measure"""

    return _aggregate_per_column(
        rows, {column: build_agg_sql(column, limits[column]) for column in limits}
    )


def repeated_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return each duplicate ``key_value``, its ``row_count`` and distinct row count (``variants``)."""
    return union_all(
        subset.groupBy(rows.columns)
        .agg(F.expr("count(*) as _copies"))
        .groupBy(F.expr(f"{key} as key_value"))
        .agg(F.expr("sum(_copies) as row_count"), F.expr("count(*) as variants"))
        .filter("row_count > 1")
        for subset in split_hot_keys(rows, key)
    )


def require_unique(rows: DataFrame, key: str) -> None:
    """Raise ``ConstraintError`` with an example duplicate if ``key`` is not unique."""
    duplicate = rows.groupBy(key).count().filter("count > 1").first()
    if duplicate:
        raise ConstraintError(
            f"{key} {duplicate[key]} occurs {duplicate['count']} times"
        )


def find_missing_parents(child_keys: DataFrame, parent_keys: DataFrame) -> DataFrame:
    """Return each orphaned foreign key as ``missing_value``, with its ``row_count``.

    Both inputs must be single-column DataFrames.
    """
    key_counts = (
        child_keys.toDF("value")
        .dropna()
        .groupBy("value")
        .agg(F.expr("count(*) as row_count"))
    )
    orphans = key_counts.join(
        parent_keys.toDF("value").distinct(), "value", "left_anti"
    )
    return orphans.selectExpr("string(value) as missing_value", "row_count")


def find_constraint_violations(row: Mapping, spec: TableSpec) -> list[str]:
    """Return a message for each not-null or length constraint that a report row violates.

    Raises ``ConstraintError`` on integer overflow, since the schema can't represent such a row.
    """
    for column in spec.schema:
        value = row[column.name]
        if column.dataType == INT and value is not None and value not in INT_RANGE:
            raise ConstraintError(
                f"{spec.name}.{column.name}: {value} doesn't fit 32 bits"
            )
    null_violations = [
        f"{column} is null" for column in spec.required if row[column] is None
    ]
    return null_violations + [
        f"{column} has over {bounds.high} characters"
        for column, bounds in spec.limits.items()
        if len(row[column] or "") not in bounds
    ]
