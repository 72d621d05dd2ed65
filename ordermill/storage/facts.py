"""Fact tables loaded from delivered files, with each row traceable to its source line."""

from collections.abc import Mapping
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermill.concurrency import run_concurrently
from ordermill.operators.joins import lookup_join
from ordermill.operators.merge import latest_per_key
from ordermill.schemas import PROVENANCE, Dataset
from ordermill.sources import csv
from ordermill.sources.landing import Landing
from ordermill.storage.scratch import cached, materialize
from ordermill.storage.warehouse import Warehouse

_VERSION_EXPR = f"struct({', '.join(PROVENANCE.names)})"

# Width of a row with a version struct relative to a narrow row, for estimating broadcast size.
_VERSION_WIDTH = 4


class StoredDrop(NamedTuple):
    """The stored rows from the drop on ``day``, and the prior versions needed to roll it back."""

    day: date
    rows: DataFrame
    states: DataFrame
    earlier: DataFrame


class FactStore:
    """Manages a dataset's fact table, quarantine table and superseded rows.

    A full load keeps all rows, including duplicates. A merged row replaces all stored rows with its
    key if it is newer, regardless of file arrival order. Fact tables without a key are appended to.
    Superseded rows are retained to support point-in-time reads and rolling back a drop.
    """

    def __init__(self, warehouse: Warehouse, dataset: Dataset):
        self.dataset, self._warehouse = dataset, warehouse
        self._key = next(iter(dataset.fact.key), None)
        self._schema = StructType([*dataset.fact.schema, *PROVENANCE])
        self.table = warehouse.table(dataset.fact.name, self._schema)
        self._superseded = warehouse.table(f"superseded_{dataset.name}", self._schema)
        self._quarantine = warehouse.table(dataset.quarantine)

    def replace(self, landing: Landing, progress: Mapping | None = None) -> DataFrame:
        """Run a full load, parsing each line once, and return the stored facts."""
        with cached(self._parsed(landing)) as parsed_df:
            self._quarantine.replace(csv.select_rejected_rows(parsed_df))
            self.table.replace(self._accepted(parsed_df, is_merged=False), progress)
        if self._superseded.exists:
            self._superseded.replace(self._superseded.read().limit(0))
        return self.table.read().select(self.dataset.fact.columns)

    def merge(self, landing: Landing, batch_id: int) -> None:
        """Merge a batch's valid rows and quarantine the rest, skipping writes already committed.

        Write volume is proportional to the batch size, not the table size.
        """
        if self.table.has_batch(batch_id):
            self._warehouse.serve(self.table)
            return
        parsed_df = materialize(self._parsed(landing))
        progress = {"batch": batch_id}

        def quarantine_rejected_rows() -> None:
            if not self._quarantine.has_batch(batch_id):
                self._quarantine.append(csv.select_rejected_rows(parsed_df), progress)

        accepted_df = self._accepted(parsed_df, is_merged=True)
        if self._key:
            upserts_df, _ = run_concurrently(
                self.table.spark,
                lambda: self._contest(accepted_df, batch_id),
                quarantine_rejected_rows,
            )
            self.table.upsert(upserts_df, [self._key], progress)
        else:
            quarantine_rejected_rows()
            self.table.append(accepted_df, progress)

    def history(self, start_date: date | None = None, readers: int = 1) -> DataFrame:
        """Return the current rows, plus any versions in effect since ``start_date`` if given.

        Each row is valid from ``drop_date`` (inclusive) to ``until`` (exclusive). ``readers`` is
        the number of concurrent scans of the result.
        """
        current_df = self.table.read(readers=readers)
        open_df = current_df.withColumn("until", F.expr("date(null)"))
        if not (self._key and start_date):
            return open_df
        recent_df = materialize(current_df.filter(F.col("drop_date") > start_date))
        superseded_df = self._earlier_versions(recent_df)
        valid_until = F.lead("drop_date").over(
            Window.partitionBy(self._key).orderBy(PROVENANCE.names)
        )
        states_df = latest_per_key(
            superseded_df.union(recent_df).withColumn(
                "state", F.expr("if(is_merged, drop_date, null)")
            ),
            [self._key, "state"],
            PROVENANCE.names,
        )
        closed_df = (
            states_df.drop("state")
            .withColumn("until", valid_until)
            .filter("until is not null")
        )
        return open_df.unionByName(
            materialize(self._rows_of(materialize(closed_df), superseded_df))
        )

    def find_drop(self, drop_date: date) -> StoredDrop:
        """Look up a drop once so that ``withdrawal`` and ``withdraw`` can share the result."""
        return StoredDrop(drop_date, *self._fallbacks(drop_date))

    def withdrawal(self, drop: StoredDrop) -> DataFrame:
        """List a drop's stored rows, each with the provenance of any row ``withdraw`` restores."""
        key = self._key or self.dataset.fact.columns[0]
        withdrawn_df, states_df = drop.rows, drop.states
        restored_df = states_df.selectExpr(
            key, *(f"{c} as restored_{c}" for c in csv.ARRIVAL_ORDER)
        )
        return lookup_join(
            withdrawn_df, restored_df, key, states_df.count()
        ).selectExpr(
            f"'{self.dataset.name}' as dataset",
            "file_name",
            "line_no",
            f"{key} as record_id",
            "if(restored_line_no is null, 'removed', 'restored') as action",
            *restored_df.columns[1:],
        )

    def withdraw(self, drop: StoredDrop) -> None:
        """Roll back a merged drop from all of the dataset's tables. This is idempotent."""
        append_tables = [
            self._quarantine,
            self._superseded if self._key else self.table,
        ]
        drop_date, withdrawn_df, states_df, superseded_df = drop
        if self._key and not withdrawn_df.isEmpty():
            changes_df = withdrawn_df.unionByName(
                self._rows_of(states_df, superseded_df)
            )
            self.table.upsert(
                changes_df, [self._key], deleted=f"drop_date = date'{drop_date}'"
            )
        for table in append_tables:
            table.remove(F.col("drop_date") == drop_date)
        self._warehouse.serve(self.table)

    def _parsed(self, landing: Landing) -> DataFrame:
        return csv.read_by_name(landing.read(self.dataset.name), self.dataset)

    def _accepted(self, parsed_df: DataFrame, is_merged: bool) -> DataFrame:
        flagged_df = parsed_df.selectExpr(
            "*", "bigint(null) as change_id", f"{is_merged} as is_merged"
        )
        return csv.select_accepted_rows(flagged_df, self._schema.names)

    def _contest(self, incoming_df: DataFrame, batch_id: int) -> DataFrame:
        """Return incoming rows that are the latest for their key, and archive superseded rows."""
        key = self._key
        existing_df = self.table.read_keys(incoming_df, self._key)
        existing_df = materialize(existing_df) if self.table.exists else existing_df
        versions_df = incoming_df.selectExpr("*", "true is_new").union(
            existing_df.selectExpr("*", "false is_new")
        )
        latest_df = latest_per_key(
            versions_df, [key], PROVENANCE.names, F.expr("count(*) as rivals")
        )
        latest_df = materialize(latest_df)
        if not self._superseded.has_batch(batch_id):
            conflicts_df = latest_df.filter("rivals > 1").selectExpr(
                key, f"{_VERSION_EXPR} winner", "is_new replaces"
            )
            joined_df = lookup_join(
                versions_df,
                conflicts_df,
                key,
                conflicts_df.count(),
                "inner",
                _VERSION_WIDTH,
            )
            superseded_df = joined_df.filter(
                f"(is_new or replaces) and {_VERSION_EXPR} != winner"
            )
            self._superseded.append(
                superseded_df.select(self._schema.names), {"batch": batch_id}
            )
        return latest_df.filter("is_new").select(self._schema.names)

    def _earlier_versions(self, df: DataFrame) -> DataFrame:
        """Return the superseded rows for the keys in ``df``.

        The result is deduplicated because a row restored and superseded again is stored twice.
        """
        return materialize(self._superseded.read_keys(df, self._key).distinct())

    def _fallbacks(self, drop_date: date) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return a drop's stored rows, the latest prior version per key, and all prior versions."""
        withdrawn_df = self.table.read().filter(F.col("drop_date") == drop_date)
        if not self._key:
            return withdrawn_df, withdrawn_df.limit(0), withdrawn_df.limit(0)
        withdrawn_df = materialize(withdrawn_df)
        superseded_df = self._earlier_versions(withdrawn_df).filter(
            F.col("drop_date") != drop_date
        )
        return (
            withdrawn_df,
            materialize(latest_per_key(superseded_df, [self._key], PROVENANCE.names)),
            superseded_df,
        )

    def _rows_of(self, states_df: DataFrame, versions_df: DataFrame) -> DataFrame:
        """Expand each full-load row to all full-load rows of its key; pass merged rows through."""
        full_load_keys_df = states_df.filter("not is_merged").drop(
            *set(self._schema.names) - {self._key}
        )
        full_load_df = versions_df.filter("not is_merged")
        expanded_df = lookup_join(
            full_load_df,
            full_load_keys_df,
            self._key,
            full_load_keys_df.count(),
            "inner",
        )
        return states_df.filter("is_merged").unionByName(expanded_df)
