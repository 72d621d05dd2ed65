"""A current-state table maintained from a change feed ordered by ``change_id``."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from ordermill.operators.merge import filter_newer_rows
from ordermill.schemas import BIGINT, struct_of
from ordermill.storage.warehouse import Warehouse


def with_null_change_id(df: DataFrame) -> DataFrame:
    """Add a null ``change_id`` so that queries for changed rows can skip the written files."""
    return df.selectExpr("*", "bigint(null) as change_id")


class LatestRowStore:
    """Stores the row with the highest ``change_id`` for each changed key.

    Rows from the initial snapshot have a null ``change_id`` and are kept until their key changes.
    """

    def __init__(self, warehouse: Warehouse, name: str, schema: StructType, key: str):
        self.table = warehouse.table(
            name, StructType([*schema, *struct_of(change_id=BIGINT)])
        )
        self._key = key

    def start_from(
        self, snapshot_df: DataFrame, progress: Mapping | None = None
    ) -> None:
        """Initialize the table from a snapshot, unless the table already exists."""
        if not self.table.exists:
            self.table.replace(with_null_change_id(snapshot_df), progress)

    def newer(self, changes_df: DataFrame) -> DataFrame:
        """Return the latest change per key, excluding stale or already applied changes."""
        incoming_df = changes_df.select(self.table.schema.names)
        return filter_newer_rows(
            self.table.read(), incoming_df, self._key, ["change_id"]
        )

    def merge(self, changes_df: DataFrame) -> None:
        """Upsert the changes. Replayed or stale changes have no effect."""
        self.table.upsert(self.newer(changes_df), [self._key])
