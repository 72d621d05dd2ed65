"""Tests for text batching, prefix sums and connected components."""

from itertools import accumulate, pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from ordermill.llm import texts
from ordermill.llm.components import find_connected_components
from ordermill.llm.spread import with_prefix_sums
from tests.llm.corpus import make_documents, make_df, connected_components


def test_map_texts_limits_batch_size_without_splitting_texts(spark, monkeypatch):
    monkeypatch.setattr(texts, "SLICE_BYTES", 4 * texts.ROW_BYTES)
    input_texts = ["a"] * 20 + ["b" * 9000] + [None] * 20

    def echo_with_batch_size(batch):
        return [batch, [len(batch)] * len(batch)]

    rows = texts.map_texts(
        make_documents(spark, input_texts),
        echo_with_batch_size,
        "text string, rows long",
    ).collect()
    assert [row.text for row in sorted(rows)] == [text or "" for text in input_texts]
    assert max(row.rows for row in rows) == 4


def test_prefix_sums_exclude_current_row(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    sizes = Random(0).choices(range(100), k=300)
    input_df = make_df(spark, reversed(list(enumerate(sizes))), "id long, size long")
    result_df = with_prefix_sums(
        input_df, ["id"], {"bytes": F.col("size"), "rows": F.lit(1)}
    )
    expected = list(zip(accumulate([0, *sizes]), range(300)))
    assert [(row.bytes, row.rows) for row in sorted(result_df.collect())] == expected


@pytest.mark.parametrize("links_per_task", [10_000, 150])
def test_connected_components_of_path_star_and_pair_graphs(spark, links_per_task):
    ids = Random(1).sample(range(-(2**62), 2**62, 2**20), 600)
    edges = [*pairwise(ids[:300]), *((ids[300], leaf) for leaf in ids[301:500])]
    edges += [*zip(ids[500::2], ids[501::2]), edges[0]]
    edges_df = make_df(spark, [*edges, (7, 7), (None, 8)], "a long, b long")
    assert dict(
        find_connected_components(edges_df, "id", links_per_task).collect()
    ) == connected_components(ids, edges)
