"""Cast string columns to a table's schema without silently turning invalid values into nulls."""

from pyspark.sql import DataFrame

from ordermill.functions.parsing import is_missing, try_parse
from ordermill.schemas import TEXT, TableSpec


def with_typed_values(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add ``typed_<column>`` for each column of ``spec``, plus row-level validation columns.

    ``bad_column`` names the first column with an unparseable value or a missing required value,
    and ``problem`` holds the error type. Both are null for valid rows.
    """
    trim_exprs = []
    typed_exprs = []
    bad_column_cases = []
    problem_cases = []
    for field in spec.schema:
        name = field.name
        if df.schema[name].dataType == TEXT:
            trim_exprs.append(f"trim({name}) as _text_{name}")
            value_sql = try_parse(f"_text_{name}", field.dataType)
            missing_sql = is_missing(f"_text_{name}")
        else:
            value_sql = f"cast({name} as {field.dataType.simpleString()})"
            missing_sql = "true"
        invalid_sql = f"typed_{name} is null" + (
            "" if name in spec.required else f" and not {missing_sql}"
        )
        typed_exprs.append(f"{value_sql} as typed_{name}")
        bad_column_cases.append(f"when {invalid_sql} then '{name}'")
        problem_cases.append(
            f"when {invalid_sql} then if({missing_sql}, 'missing', 'unreadable')"
        )
    return (
        df.selectExpr("*", *trim_exprs)
        .selectExpr("*", *typed_exprs)
        .selectExpr(
            *df.columns,
            *(f"typed_{name}" for name in spec.columns),
            f"case {' '.join(bad_column_cases)} end as bad_column",
            f"case {' '.join(problem_cases)} end as problem",
        )
    )


def typed_column_exprs(spec: TableSpec) -> list[str]:
    """Return select expressions that alias each ``typed_<column>`` to its table column name."""
    return [f"typed_{column} as {column}" for column in spec.columns]


def filter_without_pushdown(df: DataFrame, condition: str) -> DataFrame:
    """Filter on expensive derived columns while preventing predicate pushdown.

    Spark pushes a regular filter below a projection by inlining the projection's expressions, which
    would re-parse each line for every column. A generator such as ``explode`` is not pushed down.
    """
    return df.selectExpr(
        "*", f"explode(if({condition}, array(0), null)) as _kept"
    ).drop("_kept")
