"""Helpers for counting how often a job reads a stored table."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession


@contextmanager
def reads_of(spark: SparkSession, table: str) -> Iterator[list[str]]:
    """Yield a list recording each ``collect``, ``count`` or ``write`` that reads the table's files."""
    df_class, actions = type(spark.range(0)), []

    def track_action(name: str, action):
        def wrapper(df):
            if any(f"/{table}/" in path for path in df.inputFiles()):
                actions.append(name)
            return action(df)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(df_class, "collect", track_action("collect", df_class.collect))
        patch.setattr(df_class, "count", track_action("count", df_class.count))
        patch.setattr(
            df_class, "write", property(track_action("write", df_class.write.fget))
        )
        yield actions
