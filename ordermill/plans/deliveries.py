"""Validation of delivered files before they are loaded."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.measures import percent
from ordermill.schemas import DATASETS, TEXT, Dataset
from ordermill.sources.csv import parse_headers
from ordermill.sources.landing import FILE_KEY, Delivery


def build_manifest(delivery: Delivery) -> DataFrame:
    """Return one row per drop and required dataset, including missing datasets."""
    stats_structs = ", ".join(
        f"""struct('{name}' as dataset,
                   count_if(dataset = '{name}') as files,
                   sum(if(dataset = '{name}', data_lines, 0)) as data_lines,
                   count_if(dataset = '{name}' and data_lines = 0) as empty_files)"""
        for name in (dataset.name for dataset in DATASETS)
    )
    status_expr = "case when files = 0 then 'missing' when data_lines = 0 then 'empty' else 'ok' end"
    drop_ready = F.expr("every(status = 'ok')").over(Window.partitionBy("drop_date"))
    return (
        delivery.files.groupBy("drop_date")
        .agg(F.expr(f"array({stats_structs}) as datasets"))
        .selectExpr("drop_date", "inline(datasets)")
        .withColumn("status", F.expr(status_expr))
        .withColumn("drop_ready", drop_ready)
    )


def detect_header_drift(delivery: Delivery) -> DataFrame:
    """Compare each file's header with the expected columns of its dataset."""
    when_clauses = " ".join(
        f"when '{dataset.name}' then split('{','.join(dataset.fact.columns)}', ',')"
        for dataset in DATASETS
    )
    return (
        delivery.files.filter(
            F.col("dataset").isin([dataset.name for dataset in DATASETS])
        )
        .join(parse_headers(delivery), FILE_KEY, "left")
        .withColumn("expected", F.expr(f"case dataset {when_clauses} end"))
        .withColumn(
            "absent", F.expr("coalesce(array_except(expected, names), expected)")
        )
        .selectExpr(
            *FILE_KEY,
            """case when names is null then 'no_header'
                    when size(absent) > 0 then 'missing'
                    when size(names) > size(expected) then 'extra'
                    when names != expected then 'reordered'
                    else 'ok' end as status""",
            "array_join(absent, ',') as missing_columns",
            "data_lines",
        )
    )


def count_outcomes_by_file(lines: DataFrame) -> DataFrame:
    """Count accepted lines, and rejected lines by reason, for each file that has data lines."""
    reasons = ("header", "shape", "value")
    return (
        lines.groupBy(FILE_KEY)
        .agg(
            F.expr("count(*) as data_lines"),
            F.expr("count_if(reason is null) as accepted"),
            *(
                F.expr(f"count_if(reason = '{reason}') as bad_{reason}")
                for reason in reasons
            ),
            F.expr("min(if(reason is null, null, line_no)) as first_rejected_line"),
        )
        .withColumn("pct_rejected", percent("data_lines - accepted", "data_lines"))
    )


def compute_control_totals(lines: DataFrame, dataset: Dataset) -> DataFrame:
    """Return one row of control totals for a load, to reconcile against the sender's totals."""
    columns = dataset.fact.columns
    id_col = "product_id" if "product_id" in columns else "order_id"
    text_cols = [
        column for column in columns if dataset.staging.schema[column].dataType == TEXT
    ]
    text_length_expr = " + ".join(
        f"bigint(coalesce(length({column}), 0))" for column in text_cols
    )
    return lines.selectExpr(
        f"'{dataset.name}' as dataset",
        "count_if(reason is null) as rows_loaded",
        "count(reason) as lines_refused",
        f"coalesce(sum(if(reason is null, {id_col}::decimal(38, 0), null)), 0) as id_sum",
        f"coalesce(sum(if(reason is null, {text_length_expr}, 0)), 0) as text_chars",
    )
