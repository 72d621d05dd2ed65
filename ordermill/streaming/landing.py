"""Exactly-once ingestion of files from the landing directory."""

from bisect import bisect
from collections.abc import Callable, Iterator
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.schemas import LANDING_LINES
from ordermill.settings import DEFAULT_STREAM_OPTIONS, Pace
from ordermill.sources.landing import (
    FILE_KEY,
    LandingFolder,
    extract_drop_folder,
    get_landing_location,
    report_hidden_files,
)
from ordermill.sources.tables import MissingInputError, Source, build_file_stream_reader
from ordermill.storage.files import Folder, escape_glob
from ordermill.storage.ledger import Ledger
from ordermill.storage.scratch import collect_small, scratch_scope
from ordermill.storage.warehouse import Warehouse
from ordermill.streaming.batches import for_each_batch

# Fixed schema of Spark's binaryFile source. Only paths are selected, so no content is read.
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

NAMES_AT_ONCE = 200_000


def process_new_files(
    source: Source,
    ledger: Ledger,
    pace: Pace,
    load_batch: Callable[[LandingFolder, int], None],
    whole_drops: bool = False,
) -> None:
    """Call ``load_batch`` with each batch of files not yet in the ledger, and its batch ID.

    The stream only discovers new file paths. The ledger then builds batches of whole files or
    whole drops in date order, regardless of the sizes and modification times of their parts.
    """
    spark = ledger.table.spark
    location = get_landing_location(spark, source)
    if Folder(spark, location).has(f"{LANDING_LINES.name}.parquet"):
        raise MissingInputError(
            f"{location} holds an archive of lines, but a stream needs files"
        )
    report_hidden_files(spark, location)
    file_stream_df = (
        build_file_stream_reader(spark, _BINARY_FILE_SCHEMA, DEFAULT_STREAM_OPTIONS)
        .load(escape_glob(location), "binaryFile", recursiveFileLookup=True)
        .select("_metadata.file_path")
    )

    def register_and_load_files(paths_df: DataFrame, _: int) -> None:
        for uris in _batch_files_by_drop(paths_df, location):
            new_files = LandingFolder(spark, location, uris=uris)
            ledger.add(new_files.parts(), pace.files_per_batch, whole_drops)
        for batch_id in ledger.pending():
            with scratch_scope(spark):
                load_batch(
                    LandingFolder(spark, location, uris=ledger.uris_of(batch_id)),
                    batch_id,
                )
            ledger.finish(batch_id)

    for_each_batch(file_stream_df, ledger.checkpoint, pace, register_and_load_files)


def _batch_files_by_drop(paths_df: DataFrame, location: str) -> Iterator[list[str]]:
    """Yield file paths in chunks of whole drops to limit driver memory during large backfills."""
    paths_df = paths_df.withColumn(
        "drop", extract_drop_folder(F.col("file_path"), location)
    )
    file_counts = sorted(
        tuple(row.values()) for row in collect_small(paths_df.groupBy("drop").count())
    )
    while file_counts:
        num_drops = (
            bisect(list(accumulate(count for _, count in file_counts)), NAMES_AT_ONCE)
            or 1
        )
        chunk_df = paths_df.filter(
            F.col("drop").isin([drop for drop, _ in file_counts[:num_drops]])
        )
        yield [row["file_path"] for row in collect_small(chunk_df)]
        del file_counts[:num_drops]


def stream_new_files(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: Pace = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Append the unparsed data lines of each new landing file to ``raw_lines``.

    Returns the table's line and character counts per file. Fails if a new part arrives for a file
    that has already been loaded.
    """
    warehouse = Warehouse(spark, output)
    table = warehouse.table("raw_lines", LANDING_LINES.schema)

    def append_batch(landing: LandingFolder, batch_id: int) -> None:
        if not table.has_batch(batch_id):
            table.append(landing.read().lines, {"batch": batch_id})

    process_new_files(source, Ledger(warehouse, "raw_files"), pace, append_batch)
    by_file = table.read().groupBy(FILE_KEY)
    return by_file.agg(
        F.expr("count(*) as lines_loaded"), F.expr("sum(length(line)) as chars_loaded")
    )
