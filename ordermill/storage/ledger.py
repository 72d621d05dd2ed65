"""Track which delivered files a job has ingested, and in which batch."""

from collections.abc import Mapping
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermill.schemas import BIGINT, struct_of
from ordermill.sources.landing import FILE_KEY, FILE_PART_SCHEMA
from ordermill.storage.scratch import collect_small, create_local_df
from ordermill.storage.warehouse import Warehouse

_ENTRY_SCHEMA = StructType([*FILE_PART_SCHEMA, *struct_of(batch=BIGINT)])


class Ledger:
    """Assigns files to batches before loading, so a restarted job replays the same batches.

    Incremental batches are numbered from 1. Files from a full load belong to batch 0.
    """

    def __init__(self, warehouse: Warehouse, name: str):
        self.table = warehouse.table(name, _ENTRY_SCHEMA)
        self._checkpoints = warehouse.checkpoint(name)

    @property
    def checkpoint(self) -> str:
        """The file discovery stream's checkpoint path. A full load changes it, forcing a rescan."""
        return f"{self._checkpoints}_{self.table.progress.get('full_load', 0)}"

    @property
    def last_loaded(self) -> int:
        return self.table.progress.get("loaded", 0)

    def start_from(self, parts_df: DataFrame, progress: Mapping) -> None:
        """Reset the ledger and record ``parts_df`` as loaded."""
        self.table.replace(
            parts_df.withColumn("batch", F.lit(0).cast(BIGINT)).coalesce(1), progress
        )

    def add(
        self, parts_df: DataFrame, files_per_batch: int | None, group_by_drop: bool
    ) -> None:
        """Assign the untracked files in ``parts_df`` to new batches, ordered by drop date.

        A batch exceeds ``files_per_batch`` only to avoid splitting a drop.
        """
        new_parts = sorted(
            self._unknown(parts_df), key=itemgetter("drop_date", *FILE_KEY)
        )
        batch_id = self.table.progress.get("planned", 0)
        remaining_capacity = 0
        for _, group in groupby(
            new_parts,
            itemgetter("drop_date") if group_by_drop else itemgetter(*FILE_KEY),
        ):
            group = list(group)
            file_count = len(set(map(itemgetter(*FILE_KEY), group)))
            if file_count > remaining_capacity:
                batch_id = batch_id + 1
                remaining_capacity = files_per_batch or len(new_parts)
            remaining_capacity -= file_count
            for part in group:
                part["batch"] = batch_id
        if new_parts:
            entries_df = create_local_df(self.table.spark, new_parts, _ENTRY_SCHEMA)
            self.table.append(entries_df.coalesce(1), {"planned": batch_id})

    def pending(self) -> range:
        return range(self.last_loaded + 1, self.table.progress.get("planned", 0) + 1)

    def uris_of(self, batch_id: int) -> list[str]:
        return [
            row["uri"]
            for row in collect_small(self.table.read().filter(f"batch = {batch_id:d}"))
        ]

    def finish(self, batch_id: int) -> None:
        self.table.note({"loaded": batch_id})

    def _unknown(self, parts_df: DataFrame) -> list[dict]:
        """Return the file parts that are not yet in the ledger.

        Raises ``ValueError`` for a late-arriving part of a tracked file, because its first line
        would be misread as a header.
        """
        known_paths_df = (
            self.table.read()
            .groupBy(FILE_KEY)
            .agg(F.collect_set("path").alias("known"))
        )
        is_new = (
            "known is null or (size(known) > 0 and not array_contains(known, path))"
        )
        new_parts = collect_small(
            parts_df.join(known_paths_df, FILE_KEY, "left").filter(is_new)
        )
        if late_paths := [part["path"] for part in new_parts if part["known"]]:
            raise ValueError(
                f"new parts of files that are loaded already: {', '.join(late_paths)}"
            )
        return new_parts
