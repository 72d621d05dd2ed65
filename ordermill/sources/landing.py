"""Read delivered CSV files as numbered lines of text.

A landing folder uses the layout ``<dataset>/<drop date>/<file>``, for example
``orders/2022-09-01/orders-0000.csv``. Path segments may use Hive-style ``key=value`` names, and a
large file may be a folder of part files, which are read in name order. Loads that don't need drop
dates also accept ``<dataset>/<file>`` and ``<dataset>.csv``. The latter is case-insensitive and may
have a numeric suffix, as in ``Orders_2.csv``. Files must arrive atomically and never be modified.

Batch loads can read the ``landing_lines`` table, an archive of earlier deliveries, instead of the
folder.
"""

import logging
import re
from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping, Sequence
from copy import copy
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermill.operators.joins import broadcast_if_small
from ordermill.schemas import DATASETS, DATE, LANDING_LINES, TEXT, Dataset, struct_of
from ordermill.sources.tables import Inputs, MissingInputError, Source, get_locations
from ordermill.storage.files import Folder, escape_glob
from ordermill.storage.scratch import collect_small, create_local_df, materialize

log = logging.getLogger(__name__)

FILE_KEY = ["dataset", "drop_date", "file_name"]
# A part file's ``path`` is relative to the landing folder.
FILE_PART_SCHEMA = struct_of(
    dataset=TEXT, drop_date=DATE, file_name=TEXT, path=TEXT, uri=TEXT
)
_LISTING_SCHEMA = struct_of(listed=TEXT, dataset=TEXT, drop_date=DATE, file_name=TEXT)

# Alternate spelling of the shipment file's name in flat landing folders.
DATASET_ALIASES = {"shipments_deliveries": "shipment_deliveries"}
_KNOWN_DATASETS = {dataset.name: dataset.name for dataset in DATASETS} | DATASET_ALIASES

# For broadcast size estimates, a row with a file name or path counts as this many narrow rows.
FILE_ROW_WIDTH = 8

_SCHEME_AND_HOST = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"
_EMPTY_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


class DeliveredFile(NamedTuple):
    dataset: str
    drop_date: date
    file_name: str


@dataclass(frozen=True)
class Delivery:
    """A set of delivered files. Each DataFrame has ``dataset``, ``drop_date`` and ``file_name``.

    Attributes:
        files: one row per file, with its data line count in ``data_lines``.
        headers: the ``header`` of each non-empty file.
        lines: the data lines (non-empty lines after the header), as ``line_no`` and ``line``.
        file_count: the number of files, if it is known without reading them.
    """

    files: DataFrame
    headers: DataFrame
    lines: DataFrame
    file_count: int | None = None

    @classmethod
    def of_lines(cls, lines: DataFrame, file_count: int | None = None) -> "Delivery":
        is_data_line = "line_no > 1 and line != ''"
        return cls(
            files=lines.groupBy(FILE_KEY).agg(
                F.expr(f"count_if({is_data_line}) as data_lines")
            ),
            headers=lines.filter("line_no = 1").selectExpr(*FILE_KEY, "line as header"),
            lines=lines.filter(is_data_line),
            file_count=file_count,
        )


class Landing(ABC):
    """A landing zone for delivered files."""

    @abstractmethod
    def datasets(self) -> set[str]:
        """Return the names of the datasets that have at least one file."""

    @abstractmethod
    def read(self, dataset: str | None = None) -> Delivery:
        """Read one dataset's files, or all files if no dataset is given."""

    @abstractmethod
    def parts(self) -> DataFrame:
        """Return one ``FILE_PART_SCHEMA`` row per physical file. Paths are null for an archive."""

    def report_other_files(self) -> None:
        """Log an error for each file that doesn't belong to orders, reviews or shipments."""

    def require(self, datasets: Sequence[Dataset]) -> None:
        """Raise ``MissingInputError`` listing any of ``datasets`` that have no files."""
        self.report_other_files()
        if missing := {dataset.name for dataset in datasets} - self.datasets():
            raise MissingInputError(
                f"no delivered file for {', '.join(sorted(missing))}"
            )


class LandingTable(Landing):
    """A landing zone backed by a table that stores files as one row per line."""

    def __init__(self, lines: DataFrame):
        self._lines = lines

    def datasets(self) -> set[str]:
        return {
            row["dataset"]
            for row in collect_small(self._lines.select("dataset").distinct())
        }

    def read(self, dataset: str | None = None) -> Delivery:
        lines = (
            self._lines
            if dataset is None
            else self._lines.filter(F.col("dataset") == dataset)
        )
        return Delivery.of_lines(lines)

    def parts(self) -> DataFrame:
        return self._lines.selectExpr(
            *FILE_KEY, "string(null) path", "string(null) uri"
        ).distinct()


class LandingFolder(Landing):
    """A landing zone backed by a folder of text files, optionally restricted to ``uris``.

    ``undated`` is the drop date for files outside a dated folder. Without it, they raise an error.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        undated: date | None = None,
        uris: Iterable[str] | None = None,
    ):
        self._spark = spark
        location = get_landing_location(spark, location)
        if uris is None:
            report_hidden_files(spark, location)
            uris = spark.read.text(
                escape_glob(location), recursiveFileLookup=True
            ).inputFiles()
        self._root = _strip_scheme_and_host(location).rstrip("/")
        self._file_at: dict[str, DeliveredFile] = {}
        for uri in uris:
            if file := _parse_landing_path(self._path_of(uri).split("/"), undated):
                self._file_at[uri] = file

    def _path_of(self, uri: str) -> str:
        return unquote(_strip_scheme_and_host(uri)).removeprefix(f"{self._root}/")

    def up_to(self, cutoff_date: date) -> "LandingFolder":
        """Return a copy with only the files whose drop date is on or before ``cutoff_date``."""
        filtered = copy(self)
        filtered._file_at = {
            uri: f for uri, f in self._file_at.items() if f.drop_date <= cutoff_date
        }
        return filtered

    def parts(self) -> DataFrame:
        entries = self._file_at.items()
        rows = [
            {**file._asdict(), "path": self._path_of(uri), "uri": uri}
            for uri, file in entries
        ]
        return create_local_df(self._spark, rows, FILE_PART_SCHEMA)

    def report_other_files(self) -> None:
        for uri, file in self._file_at.items():
            if file.dataset not in _KNOWN_DATASETS.values():
                log.error(
                    "%s is not loaded: it belongs to no known dataset",
                    self._path_of(uri),
                )

    @property
    def files(self) -> set[DeliveredFile]:
        return set(self._file_at.values())

    def datasets(self) -> set[str]:
        return {file.dataset for file in self._file_at.values()}

    def read(self, dataset: str | None = None) -> Delivery:
        files_by_uri = {
            uri: file
            for uri, file in self._file_at.items()
            if dataset in (None, file.dataset)
        }
        if not files_by_uri:
            return Delivery.of_lines(
                create_local_df(self._spark, [], LANDING_LINES.schema), 0
            )
        return _read_numbered_lines(self._spark, files_by_uri)


def get_landing_location(spark: SparkSession, source: Source) -> str:
    """Return the source's first location, which is its landing folder."""
    folder = Folder(spark, get_locations(source)[0])
    if not folder.has():
        raise MissingInputError(f"no landing folder {folder.location}")
    return folder.location


def open_landing(spark: SparkSession, source: Source) -> Landing:
    """Open the ``landing_lines`` table in the source's first folder, falling back to its CSV files."""
    location = get_locations(source)[0]
    try:
        return LandingTable(Inputs(spark, location).read(LANDING_LINES))
    except MissingInputError:
        return LandingFolder(spark, location, undated=date.today())


def extract_drop_folder(uri: Column, location: str) -> Column:
    """Extract the drop folder, the second path segment under the landing folder; empty if absent."""
    segment_index = _strip_scheme_and_host(location).rstrip("/").count("/") + 3
    return F.split_part(
        F.regexp_replace(uri, _SCHEME_AND_HOST, ""), F.lit("/"), F.lit(segment_index)
    )


def report_hidden_files(spark: SparkSession, location: str) -> None:
    """Log an error for each CSV file or folder that Spark skips due to a ``_`` or ``.`` prefix."""
    folder = Folder(spark, location)
    for depth in range(len(FILE_KEY) + 1):
        for path, is_folder in folder.matching(f"{'*/' * depth}[_.]*").items():
            relative_path = path.removeprefix(f"{folder.location}/")
            is_csv = re.search(r"\.csv(?!.*\.crc$)[^/]*$", relative_path, re.IGNORECASE)
            if (is_folder or is_csv) and "_temporary" not in relative_path.split("/"):
                log.error(
                    "%s is not loaded: its name starts with _ or a dot", relative_path
                )


def _strip_scheme_and_host(uri: str) -> str:
    return re.sub(_SCHEME_AND_HOST, "", uri)


def _parse_partition_value(segment: str, key: str) -> str:
    if not segment.startswith(f"{key}="):
        return segment
    value = unquote(segment.removeprefix(f"{key}="))
    return "" if value == _EMPTY_PARTITION_VALUE else value


def _parse_landing_path(
    segments: Sequence[str], undated: date | None
) -> DeliveredFile | None:
    """Parse a path relative to the landing folder into a ``DeliveredFile``, or None if ignored."""
    if segments[-1].endswith(".parquet") or (
        len(segments) == 1 and ".csv" not in segments[0].lower()
    ):
        return None
    if len(segments) in (3, 4):
        dataset, drop_date, file_name = (
            _parse_partition_value(segment, key)
            for segment, key in zip(segments, FILE_KEY)
        )
        if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", drop_date):
            return DeliveredFile(dataset, date.fromisoformat(drop_date), file_name)
    elif len(segments) == 2 and undated:
        return DeliveredFile(
            _parse_partition_value(segments[0], "dataset"), undated, segments[1]
        )
    elif len(segments) == 1 and undated:
        stem = re.split(r"[-.]", segments[0])[0]
        normalized_stem = re.sub(r"[\d_ ()]+$", "", stem.lower())
        return DeliveredFile(
            _KNOWN_DATASETS.get(normalized_stem, stem), undated, segments[0]
        )
    raise ValueError(f"{'/'.join(segments)} is not <dataset>/<yyyy-MM-dd>/<file>")


def _read_lines_with_positions(spark: SparkSession, uris: Iterable[str]) -> DataFrame:
    """Read each ``line`` with its file ``path``, ``split`` offset and scan position (``place``)."""
    return spark.read.text(
        [escape_glob(unquote(uri)) for uri in uris], lineSep="\n"
    ).selectExpr(
        "_metadata.file_path as path",
        "_metadata.file_block_start as split",
        r"if(endswith(value, '\r'), left(value, length(value) - 1), value) as line",
        "monotonically_increasing_id() as place",
    )


def _summarize_splits(raw_lines: DataFrame) -> DataFrame:
    """Compute each split's total and non-empty line counts, first position and first line.

    With only ``min_by`` over strings, Spark would sort all the lines. ``collect_set`` switches it
    to hash aggregation and also identifies the splits that start a file.
    """
    is_first_split = "size(collect_set(if(split = 0, true, null))) > 0"
    return raw_lines.groupBy("path", "split").agg(
        F.expr("count(*) as size"),
        F.expr("count_if(line != '') as filled"),
        F.expr("min(place) as first_place"),
        F.expr(f"if({is_first_split}, min_by(line, place), null) as first_line"),
    )


def _read_numbered_lines(
    spark: SparkSession, files_by_uri: Mapping[str, DeliveredFile]
) -> Delivery:
    """Read the files and assign line numbers without shuffling the lines.

    The first scan counts the lines in each split. The second adds the cumulative count of the
    preceding splits to each line's position in its split, so a large file can be read in parallel.

    Both scans must produce the same splits, or the second fails. If the executor count varies, this
    requires a fixed ``spark.sql.files.minPartitionNum``, which the CLI sets.
    """
    listing_rows = [
        {"listed": _strip_scheme_and_host(uri), **file._asdict()}
        for uri, file in files_by_uri.items()
    ]
    raw_lines = _read_lines_with_positions(spark, files_by_uri)
    file_window = Window.partitionBy(FILE_KEY).orderBy(
        F.length("listed"), "listed", "split"
    )
    splits = materialize(
        _summarize_splits(raw_lines)
        .withColumn("listed", F.regexp_replace("path", _SCHEME_AND_HOST, ""))
        .join(create_local_df(spark, listing_rows, _LISTING_SCHEMA), "listed", "right")
        .withColumn("before", F.sum("size").over(file_window) - F.col("size"))
        .withColumn("header", F.expr("if(before = 0, first_line, null)"))
        .drop("listed", "first_line")
    )
    offsets = splits.select("path", "split", *FILE_KEY, "size", "first_place", "before")
    offsets = broadcast_if_small(offsets, width=FILE_ROW_WIDTH)
    line_no_expr = """if(place - first_place between 0 and size - 1, before + place - first_place + 1,
                    raise_error(concat(path, ' changed while it was being read')))"""
    data_lines_expr = "coalesce(sum(filled), 0) - count_if(header != '') as data_lines"
    return Delivery(
        files=splits.groupBy(FILE_KEY).agg(F.expr(data_lines_expr)),
        headers=splits.filter("header is not null").select(*FILE_KEY, "header"),
        lines=raw_lines.join(offsets, ["path", "split"], "left")
        .selectExpr(*FILE_KEY, f"{line_no_expr} as line_no", "line")
        .filter("line_no > 1 and line != ''"),
        file_count=len(set(files_by_uri.values())),
    )
