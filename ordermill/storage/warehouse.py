"""Manage the job output directory and its databases in the Spark catalog."""

import atexit
import logging
import re
from collections.abc import Collection, Mapping, Sequence
from datetime import date
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermill.concurrency import run_concurrently
from ordermill.operators.constraints import ConstraintError, find_constraint_violations
from ordermill.schemas import DATASETS, TableSpec
from ordermill.storage.files import Folder
from ordermill.storage.scratch import create_local_df, new_scratch_path
from ordermill.storage.table import Table

log = logging.getLogger(__name__)

_FACTS = {dataset.fact.name: dataset.fact for dataset in DATASETS}
_SERVED_TABLES = {*_FACTS, *(dataset.staging.name for dataset in DATASETS)}

_TRIAL_COMMENT = "trial run"


class DatabaseNameConflictError(ValueError):
    """Raised when the catalog database belongs to another output directory with the same name."""


class Warehouse:
    """Manages the tables and streaming checkpoints under one root directory.

    Catalog databases are named after the directory: ``s3a://lake/shop`` maps to ``shop_staging``
    and ``shop_analytics``. The staging database has a view of each fact and staging table,
    refreshed after every write. Omitting the location starts a trial run, whose tables last only
    until the application exits.
    """

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = spark
        self._is_trial = not location
        self._folder = Folder(spark, location or new_scratch_path(spark, "trial"))
        self.location = self._folder.location
        self._name = re.sub(
            r"\W", "_", self.location.rpartition("/")[2], flags=re.ASCII
        ).lower()
        self._catalog_lock = Lock()
        self._own_databases = set()

    def table(self, name: str, schema: StructType | None = None) -> Table:
        on_change = self.serve if name in _SERVED_TABLES else None
        return Table(self.spark, self._folder.path(name), schema, on_change)

    def tables(self) -> dict[str, Table]:
        candidates = {
            name: self.table(name) for name in sorted(self._folder.names_in(""))
        }
        return {name: table for name, table in candidates.items() if table.exists}

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and return its stored rows."""
        table = self.table(name)
        table.replace(df)
        return table.read()

    def create_views(self) -> None:
        """Register the current version of each table as a temporary view with the same name."""
        for name, table in self.tables().items():
            table.read().createOrReplaceTempView(f"`{name}`")

    def serve(self, table: Table) -> None:
        """Create or refresh the table's catalog views to expose its current rows."""
        name = table.location.rpartition("/")[2]
        query = table.as_sql(
            _FACTS[name].columns if name in _FACTS else table.schema.names
        )
        databases = set(self._folder.names_in("_served_in"))
        try:
            databases.add(self._database("staging"))
        except DatabaseNameConflictError as error:
            log.error("%s is written, but not readable by name: %s", name, error)
        for database in databases:
            if not self.spark.catalog.databaseExists(database):
                self._create_database(database)
            self.spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {query}")

    def also_serve_in(self, database: str) -> None:
        """Register an extra database in which all jobs writing to this output maintain views."""
        if not re.fullmatch(r"\w+", database, re.ASCII):
            raise ValueError(f"{database} is not a plain database name")
        if self._is_trial and self.spark.catalog.databaseExists(database):
            if self.spark.catalog.getDatabase(database).description != _TRIAL_COMMENT:
                raise ValueError(
                    f"a trial run must not replace the views of {database}"
                )
        if not self._folder.has(f"_served_in/{database}"):
            self._folder.make_folder(f"_served_in/{database}")

    def checkpoint(self, stream_name: str) -> str:
        """Return a stream's checkpoint path, next to its tables since neither is usable alone."""
        return self._folder.path(f"_checkpoints/{stream_name}")

    def save_report(
        self,
        spec: TableSpec,
        rows: Sequence[Mapping],
        restated_dates: Collection[date] = (),
    ) -> DataFrame:
        """Upsert daily report rows by ingestion date into an analytics table, created if absent.

        Rows that violate the table's constraints are logged and skipped, but all input rows are
        returned. Existing rows for ``restated_dates`` are deleted even without a replacement. The
        table has one row per day, so it is rewritten as a single file that any SQL client can read.
        """
        valid_rows = filter_valid_report_rows(spec, rows)
        table = self.table(spec.name, spec.schema)
        report_df = create_local_df(self.spark, valid_rows, spec.schema)
        if table.exists:
            replaced_dates = [
                *restated_dates,
                *(row["ingestion_date"] for row in valid_rows),
            ]
            report_df = (
                table.read()
                .filter(~F.col("ingestion_date").isin(replaced_dates))
                .union(report_df)
            )
        _, name, result_df = run_concurrently(
            self.spark,
            lambda: table.replace(report_df.coalesce(1)),
            lambda: self.create_report_table(spec),
            lambda: create_local_df(self.spark, rows, spec.schema),
        )
        self.spark.sql(
            f"ALTER TABLE {name} SET LOCATION {_quote_sql_string(*table.data_folders)}"
        )
        return result_df

    def create_report_table(self, spec: TableSpec) -> str:
        """Create an empty analytics table if it does not exist and return its qualified name."""
        name = f"{self._database('analytics')}.{spec.name}"
        if not self.spark.catalog.tableExists(name):
            columns = ", ".join(
                f"{f.name} {f.dataType.simpleString()}" for f in spec.schema
            )
            location_clause = (
                f"LOCATION {_quote_sql_string(self._folder.path('_databases/no_rows'))}"
            )
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet {location_clause}"
            )
        return name

    def save_bucketed(
        self,
        name: str,
        dfs: Sequence[DataFrame],
        key: str,
        num_buckets: int,
        properties: Mapping,
    ) -> str:
        """Overwrite a bucketed catalog table with all of ``dfs`` and return its qualified name.

        Writes to a uniquely named table in a new directory, then renames it to the target name.
        """
        database = self._database("bucketed")
        versioned_name = f"{name}_{uuid4().hex}"
        path = self._folder.path(f"_bucketed/{versioned_name}")
        new_table = f"{database}.{versioned_name}"
        for df in dfs:
            writer = df.write.bucketBy(num_buckets, key).sortBy(key)
            writer.saveAsTable(new_table, "parquet", "append", path=path)
        properties_sql = ", ".join(
            f"{_quote_sql_string(k)} = {_quote_sql_string(value)}"
            for k, value in properties.items()
        )
        self.spark.sql(f"ALTER TABLE {new_table} SET TBLPROPERTIES ({properties_sql})")
        self.spark.sql(f"DROP TABLE IF EXISTS {database}.{name}")
        self.spark.sql(f"ALTER TABLE {new_table} RENAME TO {database}.{name}")
        return f"{database}.{name}"

    def _database(self, layer: str) -> str:
        """Get or create the layer's database. Raises if another output owns that name."""
        name = f"{self._name}_{layer}"
        with self._catalog_lock:
            if name in self._own_databases:
                return name
            if self.spark.catalog.databaseExists(name):
                db_location = dict(
                    self.spark.sql(f"DESCRIBE DATABASE {name}").collect()
                )["Location"]
                if not Folder(self.spark, db_location).location.startswith(
                    f"{self.location}/"
                ):
                    raise DatabaseNameConflictError(
                        f"database {name} already belongs to {db_location}"
                    )
            else:
                self._create_database(name)
            self._own_databases.add(name)
        return name

    def _create_database(self, name: str) -> None:
        location_clause = (
            f"LOCATION {_quote_sql_string(self._folder.path(f'_databases/{name}'))}"
        )
        comment_clause = f"COMMENT '{_TRIAL_COMMENT}'" if self._is_trial else ""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {name} {comment_clause} {location_clause}"
        )
        if self._is_trial:
            _drop_at_exit(self.spark, name)


def filter_valid_report_rows(spec: TableSpec, rows: Sequence[Mapping]) -> list[Mapping]:
    """Return the report rows that satisfy the table's constraints and log the rest as errors."""
    if len({tuple(row[column] for column in spec.key) for row in rows}) < len(rows):
        raise ConstraintError(f"{spec.name}: {', '.join(spec.key)} is not unique")
    valid_rows = []
    for row in rows:
        if violations := find_constraint_violations(row, spec):
            log.error(
                "%s: row not written, because %s: %s",
                spec.name,
                "; ".join(violations),
                row,
            )
        else:
            valid_rows.append(row)
    return valid_rows


def _drop_at_exit(spark: SparkSession, database: str) -> None:
    """Drop a trial run's database at exit so it is not left in a persistent catalog."""

    def drop_database() -> None:
        if SparkSession.getActiveSession():
            spark.sql(f"DROP DATABASE IF EXISTS {database} CASCADE")

    if spark.conf.get("spark.sql.catalogImplementation") != "in-memory":
        atexit.register(drop_database)


def _quote_sql_string(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
