"""Select the latest version of each keyed row for upserts into a stored table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    *aggregates: Column,
) -> DataFrame:
    """Return the full row with the greatest ``order_cols`` for each key, ranking nulls lowest.

    Using an aggregation rather than a window reduces hot keys on the map side.
    """
    value_cols = [
        column for column in df.columns if column not in (*key_cols, *order_cols)
    ]
    latest_struct = F.expr(
        f"max(struct({', '.join([*order_cols, *value_cols])})) as _latest"
    )
    grouped = df.groupBy(*key_cols).agg(latest_struct, *aggregates)
    select_exprs = [
        column if column in key_cols else f"_latest.{column}" for column in df.columns
    ]
    return grouped.selectExpr(*select_exprs, *grouped.columns[len(key_cols) + 1 :])


def filter_newer_rows(
    target: DataFrame, updates: DataFrame, key: str, version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest update per key, unless ``target`` already has that version or a newer one.

    This makes a merge idempotent and independent of arrival order. Target rows without a version
    count as the oldest. Only target rows at least as new as the oldest update are read, so the
    scan usually skips nearly all files and the target table isn't shuffled.
    """
    version_struct = f"struct({', '.join(version_cols)})"
    min_version = updates.agg(F.min(version_cols[0])).scalar()
    recent_target = target.filter(F.col(version_cols[0]) >= min_version)
    target_versions = recent_target.selectExpr(
        f"{key} as _key", f"{version_struct} as _held"
    )
    is_stale = F.expr(f"{key} = _key and {version_struct} <= _held")
    return latest_per_key(updates, [key], version_cols).join(
        target_versions, is_stale, "left_anti"
    )
