"""Validation and reconciliation of landing files, run before or alongside a load."""

import logging

from pyspark.sql import DataFrame, SparkSession

from ordermill.concurrency import map_concurrently
from ordermill.operators.joins import union_all
from ordermill.plans import deliveries
from ordermill.schemas import DATASETS
from ordermill.sources import csv
from ordermill.sources.landing import open_landing
from ordermill.sources.tables import Source
from ordermill.storage.scratch import collect_small, create_local_df
from ordermill.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


def input_manifest(spark: SparkSession, source: Source) -> DataFrame:
    """Report whether all three required inputs are present and non-empty in each drop.

    Also logs an error for each missing or empty input.
    """
    manifest = deliveries.build_manifest(open_landing(spark, source).read())
    rows = collect_small(manifest)
    for row in rows:
        if row["status"] != "ok":
            log.error("drop %(drop_date)s: %(dataset)s is %(status)s", row)
    return create_local_df(spark, rows, manifest.schema)


def landing_header_check(spark: SparkSession, source: Source) -> DataFrame:
    """Detect schema drift in file headers, which would make a positional load misread columns."""
    return deliveries.detect_header_drift(open_landing(spark, source).read())


def _read_validated_lines(spark: SparkSession, source: Source) -> list[DataFrame]:
    landing = open_landing(spark, source)
    return map_concurrently(
        spark,
        lambda dataset: csv.read_by_name(landing.read(dataset.name), dataset),
        DATASETS,
    )


def landing_rejects(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Quarantine invalid input lines with their source location and rejection reason."""
    rejects_df = union_all(
        csv.select_rejected_rows(df) for df in _read_validated_lines(spark, source)
    )
    return Warehouse(spark, output).save("landing_rejects", rejects_df)


def load_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Count accepted and rejected data lines per file to help detect bad drops."""
    outcome_dfs = (
        df.select(*csv.LINE_KEY, "reason")
        for df in _read_validated_lines(spark, source)
    )
    return deliveries.count_outcomes_by_file(union_all(outcome_dfs))
