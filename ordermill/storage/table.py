"""Versioned Parquet tables with atomic commits, safe against job failures and retries.

Spark's ``overwrite`` deletes a table before its replacement exists, and plain Parquet has no
``MERGE``. Each write is therefore a regular ``write.parquet`` to a new folder, committed by a small
version file listing the table's folders. Readers see a consistent snapshot of the latest version;
nothing is modified in place or deleted. Concurrent writers are not supported.
"""

import json
from bisect import bisect
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from ordermill.operators.joins import build_key_filter, anti_join_keys
from ordermill.schemas import BIGINT, BOOLEAN, struct_of
from ordermill.storage.files import Folder, escape_glob
from ordermill.storage.scratch import collect_small, create_local_df

# Compact the update folders once their count reaches this limit.
MAX_UPDATE_FOLDERS = 32
# Rewrite the table once updates exceed both this size and this fraction of the base data.
MIN_REWRITE_BYTES = 256 * 2**20
MAX_UPDATE_SHARE = 0.25

# An append triggers small-file compaction when the folder count reaches a multiple of this.
APPENDS_PER_MERGE = 32
TARGET_FILE_BYTES = 128 * 2**20

_UPDATE_COLUMNS = struct_of(_version=BIGINT, _deleted=BOOLEAN)
_LATEST_VERSION = "max(_version) as _version"
_PARTITION_COLUMN = "partition_value"
_FOLDER_NAME_EXPR = "regexp_extract(_metadata.file_path, '(data/[^/]+)/[^/]+$')"


@dataclass(frozen=True)
class _Version:
    number: int = 0
    schema: dict | None = None
    folders: list[str] = field(default_factory=list)
    key: list[str] = field(default_factory=list)
    updates: list[str] = field(default_factory=list)
    update_bytes: int = 0
    update_rows: int = 0
    generation: int = 0
    progress: dict = field(default_factory=dict)


class Table:
    """A versioned table at ``location``, read with ``schema`` (default: the last written schema).

    Writes accept ``progress``, metadata recording which input has been processed. It is committed
    atomically with the data, so a restarted job knows exactly where to resume. Only ``replace``
    clears other jobs' progress entries. ``on_change`` is called after each write.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType | None = None,
        on_change: Callable[["Table"], None] | None = None,
    ):
        self.spark = spark
        self._folder = Folder(spark, location)
        self.location = self._folder.location
        self._declared = schema
        self._on_change = on_change
        self._version = self._load(_find_latest_version(self._folder))

    @property
    def exists(self) -> bool:
        return self._version.number > 0

    @property
    def progress(self) -> Mapping:
        return self._version.progress

    def has_batch(self, batch: int) -> bool:
        """Return whether ``batch`` is the last committed batch, which a restarted stream replays.

        An older batch raises ``ValueError``: the stream has lost its checkpoint and must stop.
        """
        committed_batch = self.progress.get("batch", -1)
        if committed_batch > batch:
            raise ValueError(
                f"{self.location} is ahead of its stream; was the checkpoint lost?"
            )
        return committed_batch == batch

    @property
    def schema(self) -> StructType:
        if self._declared is None and not self.exists:
            raise FileNotFoundError(f"no table at {self.location}")
        return self._declared or self._stored_schema

    @property
    def data_folders(self) -> list[str]:
        """The folders referenced by the current version."""
        return [
            self._folder.path(name)
            for name in self._version.folders + self._version.updates
        ]

    def superseded_folders(self) -> list[str]:
        """Return paths the current version doesn't reference, for a retention policy to expire.

        For a partially compacted folder, only the small files that were rewritten are listed.
        """
        current_paths = {*self._version.folders, *self._version.updates}
        used_folders = {name.split("/")[1] for name in current_paths}
        unused_paths = {
            f"data/{name}"
            for name in self._folder.names_in("data")
            if name not in used_folders
        }
        for folder in {
            name.rpartition("/")[0]
            for name in current_paths
            if name.endswith(".parquet")
        }:
            unused_paths |= {
                f"{folder}/{name}" for name in self._folder.names_in(folder)
            } - current_paths
        return [self._folder.path(name) for name in sorted(unused_paths)]

    @property
    def generation(self) -> int:
        """A number that stays the same as long as the table is only appended to."""
        return self._version.generation

    def read(
        self, partitions: Collection[str] | None = None, readers: int = 1
    ) -> DataFrame:
        """Read a snapshot of the table or the given partitions, unaffected by later writes.

        ``readers`` is the number of concurrent scans of the result.
        """
        folders = self._version.folders
        if partitions is not None:
            folders = [
                name for name in folders if _parse_partition_value(name) in partitions
            ]
        return self._rows(folders, self.schema, readers=readers)

    def read_keys(self, keys: DataFrame, column: str) -> DataFrame:
        """Read the current rows whose ``column`` value is in ``keys``, filtering at the scan."""
        key_filter = build_key_filter(keys, column) if self.exists else None
        return self._rows(
            self._version.folders, self.schema, key_filter, column in self._version.key
        )

    def read_stream(
        self, reader_factory: Callable[[StructType], DataStreamReader]
    ) -> DataFrame:
        """Read the current rows as a file stream. Checkpoints are valid for one ``generation``."""
        version = self._version
        columns = self.schema.names
        base_df = reader_factory(self.schema).parquet(self._pattern(version.folders))
        if not version.updates:
            return base_df
        latest_df = (
            self._updates(self.schema).groupBy(version.key).agg(F.expr(_LATEST_VERSION))
        )
        updates_df = reader_factory(_with_version_columns(self.schema)).parquet(
            self._pattern(version.updates)
        )
        upserted_df = updates_df.join(latest_df, latest_df.columns, "left_semi").filter(
            "not _deleted"
        )
        unchanged_df = base_df.join(latest_df, version.key, "left_anti")
        return unchanged_df.select(columns).union(upserted_df.select(columns))

    def as_sql(self, columns: Sequence[str]) -> str:
        """Return a SQL query for the current rows that any Spark session can run."""
        version = self._version
        select_list = ", ".join(columns)
        key = ", ".join(self._version.key)
        base, updates = (
            f"parquet.`{self._pattern(names).replace('`', '``')}`"
            for names in (version.folders, version.updates)
        )
        if not version.updates:
            return f"SELECT {select_list} FROM {base}"
        return f"""WITH latest AS (SELECT {key}, {_LATEST_VERSION} FROM {updates} GROUP BY {key})
            SELECT {select_list} FROM {base} ANTI JOIN latest USING ({key})
            UNION ALL
            SELECT {select_list} FROM {updates} SEMI JOIN latest USING ({key}, _version)
            WHERE NOT _deleted"""

    def note(self, progress: Mapping) -> None:
        """Commit progress metadata without changing any data."""
        self._store(replace(self._version, progress={**self.progress, **progress}))

    def rewind(self, predicate: Callable[[Mapping], bool]) -> bool:
        """Restore the latest version whose progress matches ``predicate``, if its files exist."""
        versions = map(self._load, range(self._version.number, 0, -1))
        version = next(
            (candidate for candidate in versions if predicate(candidate.progress)), None
        )
        if is_intact := version and all(
            map(self._folder.has, version.folders + version.updates)
        ):
            self._store(version)
        return bool(is_intact)

    def replace(self, rows: DataFrame, progress: Mapping | None = None) -> None:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        self._commit(rows.schema, progress, _Version(), folders=[self._write(rows)])

    def append(self, rows: DataFrame, progress: Mapping | None = None) -> None:
        """Append rows atomically. Must not be used on tables that receive upserts."""
        folders = [*self._version.folders, self._write(rows)]
        schema = self._widened(rows.schema)
        self._commit(schema, progress, folders=folders, generation=self.generation)
        if len(folders) % APPENDS_PER_MERGE == 0:
            self.merge_small_files()

    def remove(self, condition: Column) -> None:
        """Delete rows matching ``condition``, rewriting only the affected folders.

        Must not be used on tables that receive upserts.
        """
        df = self._scan(self._version.folders, self._stored_schema)
        affected_folders = collect_small(
            df.filter(condition).selectExpr(f"{_FOLDER_NAME_EXPR} folder").distinct()
        )
        if old_paths := self._within(affected_folders):
            remaining_df = self._scan(old_paths, self._stored_schema).filter(
                ~condition.eqNullSafe(True)
            )
            self._swap(old_paths, [self._write(remaining_df)])

    def replace_partitions(
        self, rows: DataFrame, column: str, partitions: Collection[str] | None = None
    ) -> None:
        """Overwrite the listed partitions (default: all) with ``rows`` partitioned by ``column``.

        A listed partition with no new rows is dropped. Other partitions' files are left untouched.
        """
        name = _new_folder_name()
        partitioned_df = rows.withColumn(_PARTITION_COLUMN, F.col(column)).hint(
            "rebalance", _PARTITION_COLUMN
        )
        partitioned_df.write.partitionBy(_PARTITION_COLUMN).parquet(
            self._folder.path(name)
        )
        new_folders = [
            f"{name}/{n}"
            for n in self._folder.names_in(name)
            if n.startswith(_PARTITION_COLUMN)
        ]
        retained_folders = [
            folder
            for folder in self._version.folders
            if partitions is not None
            and _parse_partition_value(folder) not in partitions
        ]
        self._commit(rows.schema, None, folders=retained_folders + new_folders)

    def upsert(
        self,
        rows: DataFrame,
        key: Sequence[str],
        progress: Mapping | None = None,
        deleted: str = "false",
    ) -> None:
        """Upsert by ``key``, replacing each key's stored rows with its incoming rows (usually one).

        Rows matching the ``deleted`` condition are tombstones. Only the incoming rows are written
        (merge-on-read); the full table is rewritten once enough updates have accumulated.
        """
        if not self.exists:
            self.replace(rows.filter(f"not ({deleted})"), progress)
            return
        schema = self._widened(rows.schema)
        previous_version = self._version
        updates_df = rows.selectExpr(
            "*", f"{previous_version.number + 1}L as _version", f"{deleted} as _deleted"
        )
        if len(previous_version.updates) >= MAX_UPDATE_FOLDERS:
            combined_df = self._updates(schema).unionByName(
                updates_df, allowMissingColumns=True
            )
            updates_df = _get_latest_upserts(combined_df, key)
            previous_version = replace(
                previous_version, updates=[], update_bytes=0, update_rows=0
            )
        update_folder = self._write(updates_df)
        update_bytes = previous_version.update_bytes + self._folder.bytes_in(
            update_folder
        )
        self._commit(
            schema,
            progress,
            key=list(key),
            updates=[*previous_version.updates, update_folder],
            update_bytes=update_bytes,
            update_rows=previous_version.update_rows
            + self._scan([update_folder], _UPDATE_COLUMNS).count(),
        )
        if (
            update_bytes >= MIN_REWRITE_BYTES
            and update_bytes > MAX_UPDATE_SHARE * self._stored_bytes()
        ):
            self.replace(
                self._rows(self._version.folders, self._stored_schema), self.progress
            )

    @property
    def is_partitioned(self) -> bool:
        return any(map(_parse_partition_value, self._version.folders))

    def files(self) -> DataFrame:
        """Return the ``folder``, ``name`` and ``length`` of each data file, excluding updates."""
        paths = [escape_glob(self._folder.path(name)) for name in self._version.folders]
        return self.spark.read.load(paths, "binaryFile").selectExpr(
            f"{_FOLDER_NAME_EXPR} as folder", "_metadata.file_name as name", "length"
        )

    def merge_small_files(self, target_bytes: int = TARGET_FILE_BYTES) -> None:
        """Compact small files in folders whose average file size is under a quarter of the target.

        Files of at least half the target size are kept. The result is committed only if row counts
        match. Compaction can shrink data substantially, so it repeats while the file count falls.
        """
        large_files_expr = f"collect_list(if(2 * length >= {target_bytes:d}, folder || '/' || name, null))"
        while True:
            folder_stats = collect_small(
                self.files()
                .groupBy("folder")
                .agg(
                    F.expr("avg(length) as mean"),
                    F.expr(f"{large_files_expr} as large"),
                    F.expr(f"count_if(2 * length < {target_bytes:d}) as small"),
                    F.expr(
                        f"sum(if(2 * length < {target_bytes:d}, length, 0)) as bytes"
                    ),
                )
                .filter(f"4 * mean < {target_bytes:d}")
            )
            target_file_count = max(
                round(sum(stats["bytes"] for stats in folder_stats) / target_bytes), 1
            )
            if sum(stats["small"] for stats in folder_stats) <= target_file_count:
                return
            old_paths = self._within(folder_stats)
            large_files = [name for stats in folder_stats for name in stats["large"]]
            df = self._scan(old_paths, self._stored_schema)
            df = df.filter(f"2 * _metadata.file_size < {target_bytes:d}").select("*")
            compacted_folder = self._write(df.repartition(target_file_count))
            if (
                self._scan([compacted_folder], self._stored_schema).count()
                != df.count()
            ):
                raise RuntimeError(
                    f"the merged files of {self.location} differ in their rows"
                )
            self._swap(old_paths, [*sorted(large_files), compacted_folder])

    def _within(self, folders: Sequence[Mapping]) -> list[str]:
        """Return the active paths in ``folders``: whole folders, or files kept by a compaction."""
        prefixes = tuple(row["folder"] for row in folders)
        return [name for name in self._version.folders if name.startswith(prefixes)]

    def _swap(self, old_paths: Collection[str], new_paths: Sequence[str]) -> None:
        retained_paths = [
            name for name in self._version.folders if name not in old_paths
        ]
        self._commit(self._stored_schema, None, folders=[*retained_paths, *new_paths])

    @property
    def _stored_schema(self) -> StructType:
        return (
            StructType.fromJson(self._version.schema) if self.exists else StructType()
        )

    def _stored_bytes(self) -> int:
        return sum(self._folder.bytes_in(name) for name in self._version.folders)

    def _scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        if not folders:
            return create_local_df(self.spark, [], schema)
        paths = [escape_glob(self._folder.path(name)) for name in folders]
        return self.spark.read.schema(schema).parquet(*paths)

    def _pattern(self, names: Sequence[str]) -> str:
        alternatives = ",".join(name.removeprefix("data/") for name in names)
        return f"{escape_glob(self.location)}/data/{{{alternatives}}}"

    def _updates(self, schema: StructType) -> DataFrame:
        return self._scan(self._version.updates, _with_version_columns(schema))

    def _rows(
        self,
        folders: Sequence[str],
        schema: StructType,
        row_filter: Callable[[DataFrame], DataFrame] | None = None,
        is_key_filter: bool = False,
        readers: int = 1,
    ) -> DataFrame:
        """Merge the base rows with their updates and apply ``row_filter``.

        If ``is_key_filter`` is set, the filter can safely run before old versions are removed.
        """
        version = self._version
        row_filter = row_filter or (lambda rows: rows)
        base_df = row_filter(self._scan(folders, schema))
        if not version.updates:
            return base_df
        updates_df = (
            row_filter(self._updates(schema))
            if is_key_filter
            else self._updates(schema)
        )
        unchanged_df = anti_join_keys(
            base_df, updates_df, version.key, version.update_rows, readers
        )
        if len(version.updates) > 1:
            updates_df = _get_latest_upserts(updates_df, version.key)
        upserted_df = updates_df.filter("not _deleted").select(schema.names)
        return unchanged_df.union(
            upserted_df if is_key_filter else row_filter(upserted_df)
        )

    def _widened(self, schema: StructType) -> StructType:
        """Return the stored schema with new columns appended. Existing rows read them as null."""
        stored_schema = self._stored_schema
        return StructType(
            [*stored_schema, *(f for f in schema if f.name not in stored_schema.names)]
        )

    def _write(self, rows: DataFrame) -> str:
        name = _new_folder_name()
        rows.write.parquet(self._folder.path(name))
        return name

    def _commit(
        self,
        schema: StructType,
        progress: Mapping | None,
        base_version: _Version | None = None,
        **changes,
    ) -> None:
        base_version = base_version or self._version
        changes = {"generation": self._version.number + 1} | changes
        progress = {**base_version.progress, **(progress or {})}
        schema_json = schema.toNullable().jsonValue()
        self._store(
            replace(base_version, schema=schema_json, progress=progress, **changes)
        )
        if self._on_change:
            self._on_change(self)

    def _store(self, version: _Version) -> None:
        version = replace(version, number=self._version.number + 1)
        self._folder.create_text(
            _version_file_path(version.number), json.dumps(asdict(version))
        )
        self._version = version

    def _load(self, number: int) -> _Version:
        metadata = (
            json.loads(self._folder.read_text(_version_file_path(number)))
            if number
            else {}
        )
        return _Version(**metadata)


def _version_file_path(number: int) -> str:
    return f"_versions/{number:010d}.json"


def _find_latest_version(folder: Folder) -> int:
    """Return the latest version number, or 0 if there is none.

    Version numbers are contiguous, so an exponential search avoids listing every version file.
    """
    upper_bound = 1
    while folder.has(_version_file_path(upper_bound)):
        upper_bound *= 2
    return bisect(
        range(1, upper_bound),
        False,
        key=lambda number: not folder.has(_version_file_path(number)),
    )


def _with_version_columns(schema: StructType) -> StructType:
    return StructType([*schema, *_UPDATE_COLUMNS])


def _get_latest_upserts(updates: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows from each key's latest upsert.

    Each key has about one row per update folder, so the window is not skewed.
    """
    latest_version = F.max("_version").over(Window.partitionBy(*key))
    return (
        updates.withColumn("_latest", latest_version)
        .filter("_version = _latest")
        .drop("_latest")
    )


def _new_folder_name() -> str:
    return f"data/{uuid4().hex}"


def _parse_partition_value(folder: str) -> str:
    return unquote(folder.partition(f"{_PARTITION_COLUMN}=")[2])
