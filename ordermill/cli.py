"""Command-line interface: one subcommand per job, with the job's parameters as options."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, is_dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ordermill.jobs import (
    changes,
    daily,
    deliveries,
    estimates,
    holidays,
    layout,
    loads,
    products,
    publishing,
    quality,
    reports,
    running_counts,
    shipments,
    staging,
)
from ordermill.operators.constraints import ConstraintError
from ordermill.schemas import Limit
from ordermill.sources.tables import MissingInputError
from ordermill.storage.warehouse import Warehouse
from ordermill.streaming import changes as change_streams
from ordermill.streaming import landing, totals

log = logging.getLogger(__name__)

Job = Callable[..., DataFrame]

JOBS: tuple[Job, ...] = (
    daily.daily_full_load,
    daily.incremental_daily_load,
    daily.increments_on_full_load,
    daily.withdraw_bad_drop,
    reports.best_performing_product,
    reports.agg_public_holiday,
    reports.agg_shipments,
    reports.agg_shipments_backfill,
    running_counts.incremental_agg_shipments,
    publishing.publish_to_database,
    deliveries.input_manifest,
    deliveries.landing_header_check,
    deliveries.landing_rejects,
    deliveries.load_reconciliation,
    loads.load_fact_orders,
    loads.load_fact_reviews,
    loads.load_fact_shipments,
    loads.inferred_schema_load,
    layout.serve_facts_by_name,
    layout.compact_appended_tables,
    layout.bucket_facts_by_order,
    staging.staging_copy_load,
    staging.append_reviews_with_serial_ids,
    staging.promote_staged_orders,
    staging.promote_staged_reviews,
    staging.promote_staged_shipments,
    quality.check_not_null,
    quality.check_unique_keys,
    quality.check_column_limits,
    quality.check_references,
    quality.check_order_amounts,
    quality.check_shipment_dates,
    quality.check_order_volume,
    quality.dedupe_fact_orders,
    quality.latest_shipment_state,
    changes.merge_order_changes,
    changes.detect_order_changes,
    changes.refresh_order_months,
    changes.shipment_version_history,
    changes.shipment_merge_audit,
    changes.order_change_lag,
    products.conform_dim_products,
    products.product_scorecard,
    products.best_product_breakdown,
    products.top_reviewed_products,
    products.monthly_best_products,
    products.late_share_by_rating,
    holidays.extend_dim_dates,
    holidays.holiday_orders_by_year,
    holidays.holiday_order_lift,
    holidays.product_holiday_demand,
    holidays.daily_order_trend,
    shipments.order_shipment_status,
    shipments.unshipped_order_worklist,
    shipments.open_shipment_backlog,
    shipments.working_day_dispatch_delay,
    shipments.shipment_performance_rollup,
    shipments.delivery_time_curve,
    shipments.customer_delivery_summary,
    estimates.approx_most_reviewed_products,
    estimates.approx_distinct_customers,
    estimates.approx_lead_time_quantiles,
    estimates.dispatch_delay_effects,
    estimates.smoothed_late_shares,
    estimates.late_shipment_risk,
    estimates.transit_time_estimate,
    estimates.daily_order_forecast,
    estimates.product_segments,
    landing.stream_new_files,
    change_streams.stream_shipment_upsert,
    change_streams.stream_order_dedupe,
    change_streams.stream_holiday_orders,
    change_streams.stream_late_shipments,
    totals.stream_review_scores,
    totals.stream_daily_order_totals,
)

SPARK_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Keep file splits consistent across scans, regardless of the current executor count.
    "spark.sql.files.minPartitionNum": "8",
    # Prefer shuffled hash joins to sort-merge joins when AQE finds the partitions small enough.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Reuse generated code across batches. The jobs add no per-session jars or files.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def day(text: str) -> date:
    return date.today() if text == "today" else date.fromisoformat(text)


def setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", maxsplit=1)
    return key, value


def limits(text: str) -> dict[str, dict[str, Limit]]:
    return {
        table: {column: Limit(*bounds) for column, bounds in columns.items()}
        for table, columns in json.loads(text).items()
    }


# Maps each job parameter to its argument type and help text.
OPTIONS: dict[str, tuple[Callable[[str], object], str]] = {
    "ingestion_date": (day, "the day under which the report is stored"),
    "holiday_year": (int, "the year whose holidays the holiday report covers"),
    "as_of": (day, "the day on which the age of an open order is measured"),
    "late_after_days": (int, "the days from order to dispatch that make a parcel late"),
    "undelivered_after_days": (
        int,
        "the age at which an order without dispatch is undelivered",
    ),
    "calendar_holiday_flag": (
        bool,
        "fill is_public_holiday from the calendar's holidays",
    ),
    "first_day": (day, "the first day of the range"),
    "last_day": (day, "the last day of the range"),
    "drop_date": (day, "the day of the drop to withdraw"),
    "weekly_only": (bool, "leave trend and season out of the model"),
    "database": (str, "the catalog database in which the facts are readable by name"),
    "target_file_bytes": (int, "the size to merge small files to"),
    "files_per_batch": (
        int,
        "the most files in one batch; a daily load never splits a drop",
    ),
    "watch_every": (
        str,
        "keep running, and look for new files at this interval: '5 minutes'",
    ),
    "url": (str, "the JDBC URL of the database"),
    "fact_schema": (str, "the database schema of the fact tables"),
    "report_schema": (str, "the database schema of the reports"),
    "connections_per_table": (int, "the most connections that write to one table"),
    "buckets": (int, "the buckets per table; by default as many as shuffle partitions"),
    "required": (json.loads, 'the required columns, as {"table": ["column"]}'),
    "keys": (json.loads, 'the primary keys, as {"table": "column"}'),
    "limits": (limits, 'the limits, as {"table": {"column": [low, high]}}'),
    "tolerance": (float, "by how much a total may differ from price times quantity"),
    "factor": (
        float,
        "how many times more or fewer orders than usual make a day unusual",
    ),
    "places": (int, "the length of the ranking"),
    "yearly_holidays": (json.loads, 'the holidays of every year, as ["MM-dd"]'),
    "from_nothing": (bool, "build the calendar without reading a stored one"),
    "baseline_days": (
        int,
        "how far before and after a holiday to look for working days",
    ),
    "share": (
        float,
        "the share of all reviews from which a product is always reported",
    ),
    "count": (int, "the number of segments"),
}


def _parameters(job: Job) -> dict[str, object]:
    """Return the job's optional parameters and their defaults."""
    params = inspect.signature(job).parameters.values()
    return {
        param.name: param.default
        for param in params
        if param.default is not param.empty
    }


def _add_job_option(
    parser: argparse.ArgumentParser, name: str, default: object
) -> None:
    arg_type, help_text = OPTIONS[name]
    flag = f"--{name.replace('_', '-')}"
    if name == "ingestion_date":
        default = "today"
    if arg_type is bool:
        parser.add_argument(flag, action="store_true", help=help_text)
    elif isinstance(default, str | int | float | date):
        parser.add_argument(
            flag, type=arg_type, default=default, help=f"{help_text} ({default})"
        )
    else:
        parser.add_argument(flag, type=arg_type, default=default, help=help_text)


def build_parser() -> argparse.ArgumentParser:
    shared = argparse.ArgumentParser(add_help=False)
    shared.add_argument(
        "--source", nargs="+", required=True, help="folders, or catalog:<database>"
    )
    shared.add_argument(
        "--output", help="the folder of the tables; without it, nothing is kept"
    )
    shared.add_argument(
        "--show", type=int, default=20, help="the result rows to print (20)"
    )
    shared.add_argument(
        "--fail-if", help="end with status 3 if a result row meets this condition"
    )
    shared.add_argument(
        "--conf", type=setting, action="append", help="a Spark setting, key=value"
    )
    parser = argparse.ArgumentParser(prog="ordermill")
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        docstring = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            job.__name__,
            parents=[shared],
            help=docstring.splitlines()[0],
            description=docstring,
        )
        job_parser.set_defaults(job=job)
        for name, default in _parameters(job).items():
            if is_dataclass(default):
                for field, value in asdict(default).items():
                    _add_job_option(job_parser, field, value)
            elif name != "output":
                _add_job_option(job_parser, name, default)
    return parser


def run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run the selected job. If it writes no table itself, save its result under the job name."""
    job, values, kwargs = options.job, vars(options), {}
    for name, default in _parameters(job).items():
        if is_dataclass(default):
            kwargs[name] = replace(
                default, **{field: values[field] for field in asdict(default)}
            )
        else:
            kwargs[name] = values[name]
    result = job(spark, options.source, **kwargs)
    if options.output and "output" not in kwargs:
        return Warehouse(spark, options.output).save(job.__name__, result)
    return result


class _ErrorCounter(logging.Handler):
    """Logging handler that counts the non-fatal errors logged by a job."""

    def __init__(self):
        super().__init__(logging.ERROR)
        self.count = 0

    def emit(self, record: logging.LogRecord) -> None:
        self.count += 1


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job. Return exit code 1 if it failed, or 3 if it completed but logged errors."""
    options = build_parser().parse_args(argv)
    error_counter = _ErrorCounter()
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    package_logger = logging.getLogger("ordermill")
    package_logger.setLevel(logging.INFO)
    package_logger.addHandler(error_counter)
    builder = SparkSession.builder.appName(f"ordermill {options.job.__name__}")
    spark = builder.config(map=SPARK_DEFAULTS | dict(options.conf or ())).getOrCreate()
    try:
        result = run(spark, options)
        if options.show:
            result.show(options.show, truncate=False)
        if options.fail_if and not result.filter(options.fail_if).isEmpty():
            log.error("the result has rows with %s", options.fail_if)
    except (MissingInputError, ConstraintError) as error:
        log.error("%s", error)
        return 1
    finally:
        package_logger.removeHandler(error_counter)
    return 3 if error_counter.count else 0
