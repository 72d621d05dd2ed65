"""Look up input tables by name and read them with their declared schemas."""

import hashlib
import json
import os
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from ordermill import schemas
from ordermill.schemas import TableSpec
from ordermill.settings import Pace
from ordermill.storage.files import Folder, escape_glob
from ordermill.storage.table import Table

Source = str | Sequence[str]

CATALOG_PREFIX = "catalog:"

_COPY_OF_KEY = "ordermill.copy_of"


class MissingInputError(FileNotFoundError):
    """Raised when a required input table or delivered dataset does not exist."""


class ShopTables(NamedTuple):
    """The three fact tables and two dimension tables used by the daily reports."""

    orders: DataFrame
    reviews: DataFrame
    shipments: DataFrame
    products: DataFrame
    dates: DataFrame


class Stream(NamedTuple):
    """A streaming DataFrame and the generation of its source table.

    A new ``generation`` indicates a non-append change, so consumers must reprocess from scratch.
    """

    rows: DataFrame
    generation: int = 0


def get_locations(source: Source) -> list[str]:
    return (
        [str(source)]
        if isinstance(source, str | os.PathLike)
        else list(map(str, source))
    )


def build_file_stream_reader(
    spark: SparkSession, schema: StructType | str, options: Pace
) -> DataStreamReader:
    # By default, a file stream ignores files over a week older than the newest file it has seen.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if options.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", options.files_per_batch)
    return reader


def _hash_file_names(df: DataFrame) -> str:
    """Hash the input file names. Every write uses new names, so this identifies a table version."""
    return hashlib.sha256("\n".join(sorted(df.inputFiles())).encode()).hexdigest()


class Inputs:
    """Reads input tables from one or more locations, searched in order.

    Within a folder, a table is either ``<name>.parquet`` (a file or a folder of files) or a table
    written by this library, so a load job's output folder is a valid source for the reports.
    The location ``catalog:<database>`` refers to a database in a Spark catalog.
    """

    def __init__(self, spark: SparkSession, source: Source):
        self.spark = spark
        self._locations = get_locations(source)

    def read(self, spec: TableSpec) -> DataFrame:
        for location in self._locations:
            if location.startswith(CATALOG_PREFIX):
                df = self._in_database(location.removeprefix(CATALOG_PREFIX), spec)
            else:
                df = self._in_folder(Folder(self.spark, location), spec)
            if df is not None:
                return df
        raise self._missing(spec)

    def read_stream(self, spec: TableSpec, options: Pace) -> Stream:
        """Read the table as a stream that picks up new files or appended rows."""
        paths = (
            location
            for location in self._locations
            if not location.startswith(CATALOG_PREFIX)
        )
        for folder in (Folder(self.spark, path) for path in paths):
            if folder.has(f"{spec.name}.parquet"):
                # The streaming file source only accepts a single file through a glob pattern.
                pattern = f"{escape_glob(folder.location)}/{{{spec.name}.parquet}}"
                return Stream(
                    build_file_stream_reader(self.spark, spec.schema, options).parquet(
                        pattern
                    )
                )
            if (table := Table(self.spark, folder.path(spec.name), spec.schema)).exists:
                if options.watch_every:
                    raise ValueError(
                        f"{table.location} can't be watched; run after each load"
                    )
                df = table.read_stream(
                    lambda schema: build_file_stream_reader(self.spark, schema, options)
                )
                return Stream(df, table.generation)
        raise self._missing(spec)

    def copy_properties(self, df: DataFrame) -> dict[str, str]:
        """Return the table properties used to reject a stale catalog copy of ``df`` on read."""
        return {
            _COPY_OF_KEY: json.dumps(
                [self._qualified_locations(), _hash_file_names(df)]
            )
        }

    def _qualified_locations(self) -> list[str]:
        return [
            (
                location
                if location.startswith(CATALOG_PREFIX)
                else Folder(self.spark, location).location
            )
            for location in self._locations
        ]

    def _in_folder(self, folder: Folder, spec: TableSpec) -> DataFrame | None:
        if folder.has(f"{spec.name}.parquet"):
            path = escape_glob(folder.path(f"{spec.name}.parquet"))
            return (
                self.spark.read.schema(spec.schema).parquet(path).select(spec.columns)
            )
        table = Table(self.spark, folder.path(spec.name), spec.schema)
        return table.read() if table.exists else None

    def _in_database(self, database: str, spec: TableSpec) -> DataFrame | None:
        table_name = f"{database}.{spec.name}"
        if not self.spark.catalog.tableExists(table_name):
            return None
        if origin := dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {table_name}").collect()
        ).get(_COPY_OF_KEY):
            source, digest = json.loads(origin)
            if _hash_file_names(Inputs(self.spark, source).read(spec)) != digest:
                raise MissingInputError(
                    f"{table_name} is stale, because its source has changed"
                )
        return self.spark.table(table_name).select(
            *(F.col(c.name).cast(c.dataType) for c in spec.schema)
        )

    def _missing(self, spec: TableSpec) -> MissingInputError:
        return MissingInputError(
            f"no table {spec.name} in {', '.join(self._locations)}"
        )

    @property
    def orders(self) -> DataFrame:
        return self.read(schemas.FACT_ORDERS)

    @property
    def reviews(self) -> DataFrame:
        return self.read(schemas.FACT_REVIEWS)

    @property
    def shipments(self) -> DataFrame:
        return self.read(schemas.FACT_SHIPMENTS)

    @property
    def products(self) -> DataFrame:
        return self.read(schemas.DIM_PRODUCTS)

    @property
    def dates(self) -> DataFrame:
        return self.read(schemas.DIM_DATES)

    @property
    def shop(self) -> ShopTables:
        return ShopTables(
            self.orders, self.reviews, self.shipments, self.products, self.dates
        )

    @property
    def order_changes(self) -> DataFrame:
        return self.read(schemas.ORDER_CHANGES)

    @property
    def shipment_changes(self) -> DataFrame:
        return self.read(schemas.SHIPMENT_CHANGES)
