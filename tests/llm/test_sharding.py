"""Tests for Hilbert curve indexing, size-balanced sharding and shard pruning."""

import zlib
from collections import defaultdict
from itertools import product
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordermill.llm.sharding import assign_shards, hilbert_index, write_shards
from tests.llm.corpus import make_df, make_edge_case_documents

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 5), (3, 3), (5, 2)])
def test_hilbert_curve_is_continuous_and_visits_every_cell(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions))).T
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(cells.shape[1]))
    assert set(np.abs(np.diff(cells[:, np.argsort(index)])).sum(axis=0)) == {1}


def test_shards_are_contiguous_and_size_balanced_under_skew(spark):
    rng = Random(0)
    rows = [(i, "é" * 20, "en", "hot", 20) for i in range(500)]
    for i in range(500, 1500):
        size = rng.randint(0, 90)
        rows.append((i, "x" * size, rng.choice(["de", "en", None]), f"s{i % 9}", size))
    assignments = (
        assign_shards(make_df(spark, rows, SCHEMA), 16)
        .orderBy("shard", "slot")
        .collect()
    )
    shards = defaultdict(list)
    for row in assignments:
        shards[row.shard].append(row)
    mean_shard_bytes = sum(len(row[1].encode()) + 1 for row in rows) / 16
    assert sorted(row.row.doc_id for row in assignments) == list(range(1500))
    assert [row.curve_index for row in assignments] == sorted(
        row.curve_index for row in assignments
    )
    assert list(shards) == list(range(16))
    for shard_rows in shards.values():
        assert [row.slot for row in shard_rows] == list(range(len(shard_rows)))
        assert sum(row.size for row in shard_rows) == pytest.approx(
            mean_shard_bytes, abs=91
        )


def test_layout_allows_shard_pruning_on_either_dimension(spark, tmp_path):
    rows = [
        (32 * a + b, "x", None, f"site{a:02}", b * b)
        for a, b in product(range(32), repeat=2)
    ]
    write_shards(
        make_df(spark, rows, SCHEMA), f"{tmp_path}/shards", 16, ["source", "n_chars"]
    )
    written_df = spark.read.parquet(f"{tmp_path}/shards")
    assert sorted(map(tuple, written_df.drop("shard").collect())) == rows
    for column in ("source", "n_chars"):
        shard_counts_df = written_df.groupBy(column).agg(
            F.count_distinct("shard").alias("shards")
        )
        assert {row.shards for row in shard_counts_df.collect()} == {4}


def test_handles_edge_case_and_empty_input(spark):
    docs_df = make_edge_case_documents(spark).withColumn(
        "unknown", F.lit(None).cast("date")
    )
    actual = assign_shards(docs_df, 3, ["unknown", "doc_id", "shard"]).collect()
    texts = [(row.text or "").encode() for row in docs_df.collect()]
    expected = sorted((len(text) + 1, zlib.crc32(text)) for text in texts)
    assert sorted((row.size, row.text_crc32) for row in actual) == expected
    assert assign_shards(make_df(spark, [], SCHEMA), 3).collect() == []
