"""Daily pipeline from landing files to the three reports: full and incremental loads and rollbacks.

These jobs share the tables of one output and can run in any order. The first ``source`` directory
is the landing zone. Dimension tables are read from ``source``, falling back to the output.
"""

import logging
from collections.abc import Collection, Sequence
from datetime import date
from itertools import batched
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermill.concurrency import map_concurrently, run_concurrently
from ordermill.functions.measures import weighted_count_if
from ordermill.jobs.reports import all_reports
from ordermill.operators.joins import union_all
from ordermill.plans.pairs import hot_orders
from ordermill.plans.report_days import ReportDays
from ordermill.schemas import (
    BIGINT,
    DAILY_REPORTS,
    DATASETS,
    DATE,
    TEXT,
    TableSpec,
    struct_of,
)
from ordermill.settings import (
    DEFAULT_STREAM_OPTIONS,
    DEFAULT_RULES,
    FIRST_INGESTION_DATE,
    Pace,
    BusinessRules,
)
from ordermill.sources.landing import Landing, LandingFolder, open_landing
from ordermill.sources.tables import Inputs, ShopTables, Source, get_locations
from ordermill.storage.facts import FactStore
from ordermill.storage.ledger import Ledger
from ordermill.storage.scratch import collect_small, create_local_df
from ordermill.storage.warehouse import Warehouse
from ordermill.streaming.landing import process_new_files

log = logging.getLogger(__name__)

_COUNT_COLUMNS = ("orders_stored", "reviews_stored", "shipments_stored")

# Maximum scans of each fact table in one pass of the concurrently running reports.
_SCANS_PER_PASS = 5

# Report dates that share those scans. Each adds aggregate columns, so long backfills are batched.
_DAYS_PER_PASS = 16

DAILY_RUNS = TableSpec(
    "daily_runs",
    StructType(
        [
            *struct_of(
                ingestion_date=DATE,
                load_kind=TEXT,
                **dict.fromkeys(_COUNT_COLUMNS, BIGINT),
            ),
            *(column for spec in DAILY_REPORTS for column in spec.schema[1:]),
        ]
    ),
    key=("ingestion_date",),
)

_WITHDRAWN_LINES_SCHEMA = struct_of(
    dataset=TEXT,
    file_name=TEXT,
    line_no=BIGINT,
    record_id=BIGINT,
    action=TEXT,
    restored_drop_date=DATE,
    restored_file_name=TEXT,
    restored_line_no=BIGINT,
    drop_date=DATE,
    withdrawal=BIGINT,
)


def daily_full_load(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    ingestion_date: date = FIRST_INGESTION_DATE,
    rules: BusinessRules = DEFAULT_RULES,
) -> DataFrame:
    """Validate the landing files, overwrite the three fact tables and write the three reports.

    Returns one row with the row counts and report metrics. Nothing is written if an input is
    missing, and no report is written if a load fails. Rerun the job to finish an interrupted run.
    """
    loader = _DailyLoader(Warehouse(spark, output), source, rules)
    summary = loader.load_all(open_landing(spark, source), ingestion_date)
    column_renames = {name: name.replace("stored", "loaded") for name in _COUNT_COLUMNS}
    summary_df = create_local_df(spark, [summary], DAILY_RUNS.schema)
    return summary_df.drop("load_kind").withColumnsRenamed(column_renames)


def incremental_daily_load(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    rules: BusinessRules = DEFAULT_RULES,
    pace: Pace = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Incrementally load new landing files and write the three reports as of each new drop.

    Orders and shipments are upserted by id, keeping the last delivered record; reviews are
    appended. A late-arriving drop causes the reports of later drops to be recomputed. Returns the
    ``daily_runs`` table, with the row counts and report metrics as of each loaded drop.
    """
    loader = _DailyLoader(Warehouse(spark, output), source, rules)
    loader.load_new(pace)
    return loader.runs().drop("load_kind")


def increments_on_full_load(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    rules: BusinessRules = DEFAULT_RULES,
    pace: Pace = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Bootstrap the output with a full load, then keep it current with incremental loads.

    The full load covers drops up to the first date by which all three datasets have a file, and is
    skipped if the output already has one. Returns ``daily_runs``, including ``load_kind``.
    """
    loader = _DailyLoader(Warehouse(spark, output), source, rules)
    if "full_load" not in loader.ledger.table.progress:
        landing = LandingFolder(spark, get_locations(source)[0])
        landing.require(DATASETS)
        files = landing.files
        cutoff = max(
            min(f.drop_date for f in files if f.dataset == ds.name) for ds in DATASETS
        )
        loader.load_all(landing.up_to(cutoff), cutoff)
    loader.load_new(pace)
    return loader.runs()


def withdraw_bad_drop(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    drop_date: date | None = None,
    rules: BusinessRules = DEFAULT_RULES,
) -> DataFrame:
    """Roll back an incrementally loaded drop from the output.

    Restores the rows it overwrote, deletes its reports and recomputes later ones. Incremental loads
    won't reload its files, but do load corrected files with new names. A full load still reads all
    files it finds. Returns the drop's lines that were facts, as recorded in ``withdrawn_lines``.
    """
    if not (output and drop_date):
        raise ValueError("name the output and the drop to withdraw from it")
    return _DailyLoader(Warehouse(spark, output), source, rules).withdraw(drop_date)


def _count_daily_rows(
    tables: ShopTables, days: ReportDays
) -> tuple[dict[date, dict], int]:
    """Return row counts by date and fact table, and the total order and shipment row count."""
    facts_df = union_all(
        df.selectExpr(f"'{name}' fact", *days.span)
        for name, df in zip(_COUNT_COLUMNS, tables)
    )

    def build_count_exprs(weight: str) -> list[Column]:
        fact_counts = [
            weighted_count_if(f"fact = '{name}'", weight).alias(name)
            for name in _COUNT_COLUMNS
        ]
        return [
            *fact_counts,
            F.expr("count_if(fact != 'reviews_stored') as rows_to_join"),
        ]

    totals = collect_small(days.totals(facts_df, build_count_exprs))
    row_counts = {
        row["ingestion_date"]: {name: row[name] for name in _COUNT_COLUMNS}
        for row in totals
    }
    return row_counts, totals[0]["rows_to_join"]


class _DailyLoader:
    """Manages one output's fact tables, reports and ledger. Each step writes the ledger last."""

    def __init__(self, warehouse: Warehouse, source: Source, rules: BusinessRules):
        self._warehouse = warehouse
        self._source = source
        self._rules = rules
        self._spark = warehouse.spark
        self.ledger = Ledger(warehouse, "loaded_files")

    def runs(self) -> DataFrame:
        return self._warehouse.table(DAILY_RUNS.name, DAILY_RUNS.schema).read()

    def load_all(self, landing: Landing, ingestion_date: date) -> dict:
        landing.require(DATASETS)
        dimensions = self._dimensions()
        load_marker = {"full_load": uuid4().hex}
        facts = map_concurrently(
            self._spark,
            lambda store: store.replace(landing, load_marker),
            self._facts(),
        )
        days = ReportDays.of(ingestion_date)
        (summary,) = self._summaries(
            ShopTables(*facts, *dimensions), days, full_days=days.dates
        )
        self._publish([summary])
        self.ledger.start_from(landing.parts(), load_marker)
        return summary

    def load_new(self, pace: Pace) -> None:
        def load_batch(landing: LandingFolder, batch: int) -> None:
            landing.report_other_files()
            map_concurrently(
                self._spark,
                lambda store: store.merge(landing, batch),
                self._own_facts(),
            )
            self._report_from(min(file.drop_date for file in landing.files), batch)

        if day := self.ledger.table.progress.get("withdrawing"):
            raise ValueError(f"the withdrawal of {day} was stopped; run it again first")
        self._own_facts()
        self._dimensions()
        process_new_files(self._source, self.ledger, pace, load_batch, whole_drops=True)

    def withdraw(self, day: date) -> DataFrame:
        ledger = self.ledger.table
        stores = self._own_facts()
        last_batch = self.ledger.last_loaded
        self._dimensions()
        pending_withdrawal = ledger.progress.get("withdrawing")
        if self.ledger.pending() or pending_withdrawal not in (None, str(day)):
            raise ValueError(
                "an increment or another withdrawal was stopped; run it again first"
            )
        audit_table = self._warehouse.table("withdrawn_lines", _WITHDRAWN_LINES_SCHEMA)
        withdrawal_id = ledger.progress.get("withdrawals", 0) + 1
        full_days, merged_days = self._loaded_days(last_batch)
        if day in full_days:
            raise ValueError(
                f"{day} is part of a full load; repeat that without the drop's files"
            )
        if pending_withdrawal or day in merged_days:
            withdrawn_drops = ledger.progress.get("withdrawn", {}) | {
                str(day): last_batch
            }
            ledger.note({"withdrawing": str(day), "withdrawn": withdrawn_drops})
            drops = dict(
                zip(
                    stores,
                    map_concurrently(
                        self._spark, lambda store: store.find_drop(day), stores
                    ),
                )
            )
            if not audit_table.has_batch(withdrawal_id):
                audit_dfs = map_concurrently(
                    self._spark, lambda store: store.withdrawal(drops[store]), stores
                )
                audit_exprs = (
                    f"date'{day}' as drop_date",
                    f"{withdrawal_id}L as withdrawal",
                )
                audit_table.append(
                    union_all(audit_dfs).selectExpr("*", *audit_exprs),
                    {"batch": withdrawal_id},
                )
            map_concurrently(
                self._spark, lambda store: store.withdraw(drops[store]), stores
            )
            self._report_from(day, last_batch)
            ledger.note({"withdrawing": None, "withdrawals": withdrawal_id})
        return (
            audit_table.read()
            .filter(F.col("withdrawal") == withdrawal_id)
            .drop("drop_date", "withdrawal")
        )

    def _facts(self) -> list[FactStore]:
        return [FactStore(self._warehouse, dataset) for dataset in DATASETS]

    def _own_facts(self) -> list[FactStore]:
        """Return the fact stores, raising if any table is inconsistent with the ledger."""
        stores = self._facts()
        full_load_id = self.ledger.table.progress.get("full_load")
        for table in (store.table for store in stores if store.table.exists):
            progress = table.progress
            if progress.get("full_load") != full_load_id or not (
                full_load_id or "batch" in progress
            ):
                raise ValueError(
                    f"{table.location} belongs to another job; make a full load first"
                )
        return stores

    def _dimensions(self) -> tuple[DataFrame, DataFrame]:
        """Read the current product and date dimensions, raising if either is missing."""
        inputs = Inputs(
            self._spark, [*get_locations(self._source), self._warehouse.location]
        )
        return inputs.products, inputs.dates

    def _loaded_days(self, batch: int) -> tuple[set[date], set[date]]:
        """Return the full-load and incremental drop dates in the fact tables as of ``batch``."""
        ledger_df = self.ledger.table.read().filter(F.col("batch") <= batch)
        withdrawn_drops = self.ledger.table.progress.get("withdrawn", {})
        rows = collect_small(ledger_df.select("drop_date", "batch").distinct())
        drop_batches = [(row["drop_date"], row["batch"]) for row in rows]
        merged_days = {
            day
            for day, batch_id in drop_batches
            if batch_id > withdrawn_drops.get(str(day), 0)
        }
        return {day for day, batch_id in drop_batches if batch_id == 0}, merged_days

    def _report_from(self, first_day: date, batch: int) -> None:
        """Write the reports for each drop from ``first_day`` onward.

        Drops in a full load are reported together under its last drop date.
        """
        full_days, merged_days = self._loaded_days(batch)
        full_load_date = max(full_days, default=date.min)
        days = sorted(
            day
            for day in full_days | merged_days
            if day >= max(first_day, full_load_date)
        )
        history_start = days[0] if len(days) > 1 else None
        facts = map_concurrently(
            self._spark,
            lambda store: store.history(history_start, _SCANS_PER_PASS),
            self._facts(),
        )
        dimensions, summaries = self._dimensions(), []
        for report_days in map(ReportDays, batched(days, _DAYS_PER_PASS)):
            tables = ShopTables(*map(report_days.facts, facts), *dimensions)
            summaries += self._summaries(tables, report_days, full_days)
        self._publish(summaries, restated={max(first_day, full_load_date), *days})

    def _summaries(
        self, tables: ShopTables, days: ReportDays, full_days: Collection[date]
    ) -> list[dict]:
        """Return each date's fact row counts and the metrics of any report with a row for it."""
        row_counts, rows_to_join = _count_daily_rows(tables, days)
        summaries = {}
        for day in days.dates:
            log.info("facts for %s: %s", day, row_counts[day])
            load_kind = "full" if day in full_days else "incremental"
            summaries[day] = row_counts[day] | {
                "ingestion_date": day,
                "load_kind": load_kind,
            }
        hot_keys = hot_orders(tables.orders, tables.shipments, rows_to_join)
        for report in all_reports(tables, days, self._rules, hot_keys):
            for row in report.rows:
                summaries[row["ingestion_date"]] |= row
        return list(summaries.values())

    def _publish(
        self, summaries: Sequence[dict], restated: Collection[date] = ()
    ) -> None:
        def write_report(spec: TableSpec) -> None:
            metrics = [column for column in spec.columns if column not in spec.key]
            non_empty = [
                row for row in summaries if any(row.get(c) is not None for c in metrics)
            ]
            rows = [
                {column: row.get(column) for column in spec.columns}
                for row in non_empty
            ]
            self._warehouse.save_report(spec, rows, restated)

        map_concurrently(self._spark, write_report, [DAILY_RUNS, *DAILY_REPORTS])
