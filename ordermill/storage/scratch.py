"""Materialize intermediate results so they are computed once and survive executor loss."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ordermill.storage.files import Folder, escape_glob

# Fits the largest result ever collected: one row per day for 10,000 years.
MAX_COLLECTED_ROWS = 4_000_000

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return f"{spark.conf.get('spark.sql.warehouse.dir')}/_scratch"


@cache
def _get_application_folder(spark: SparkSession, shared_folder: str) -> str:
    return Folder(spark, shared_folder).make_temporary("ordermill").location


def new_scratch_path(spark: SparkSession, prefix: str = "rows") -> str:
    """An unused path below ``spark.checkpoint.dir`` that is cleared when the application ends."""
    parent = _scope.get() or _get_application_folder(spark, _get_shared_folder(spark))
    return f"{parent}/{prefix}_{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate results on exit so they don't accumulate in a loop."""
    parent = Folder(spark, _get_application_folder(spark, _get_shared_folder(spark)))
    folder = parent.make_temporary("step")
    token = _scope.set(folder.location)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.discard()


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared scratch folder and read it back.

    This truncates the lineage and gives the planner accurate size statistics.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(escape_glob(path))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within the block. Lost partitions are recomputed from lineage."""
    rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield rows
    finally:
        rows.unpersist()


def collect_small(rows: DataFrame) -> list[dict]:
    """Collect a small result, such as one row per day; fail above ``MAX_COLLECTED_ROWS`` rows."""
    collected = rows.take(MAX_COLLECTED_ROWS + 1)
    if len(collected) > MAX_COLLECTED_ROWS:
        raise ValueError(
            f"expected at most {MAX_COLLECTED_ROWS} rows of {rows.columns}"
        )
    return [row.asDict() for row in collected]


def materialize_small(rows: DataFrame) -> DataFrame:
    """Collect a small result into a local DataFrame that can be reused without recomputation."""
    return create_local_df(rows.sparkSession, collect_small(rows), rows.schema)


def create_local_df(
    spark: SparkSession, rows: Sequence[Mapping], schema: StructType
) -> DataFrame:
    """Create a DataFrame through Arrow to avoid Python workers. Missing values become null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )
