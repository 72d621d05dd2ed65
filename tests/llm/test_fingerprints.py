"""Tests for equality, incremental updates and similarity of multiset fingerprints."""

from random import Random

import pytest

from ordermill.llm.fingerprints import (
    LANES,
    apply_edits,
    compare_fingerprints,
    fingerprint,
)
from tests.llm.corpus import make_documents, make_df, make_edge_case_documents, words


def compute_fingerprints(spark, texts) -> list[bytes]:
    return [
        row.fingerprint for row in fingerprint(make_documents(spark, texts)).collect()
    ]


def test_fingerprint_ignores_paragraph_order_but_not_counts(spark):
    same = compute_fingerprints(spark, ["a\nb c\na", "b c\r\n\r\na\na\n"])
    different = compute_fingerprints(
        spark, ["a\nb c\na", "a\nb c", "a\nc b\na", "a b c\na", ""]
    )
    assert (len(set(same)), len(set(different))) == (1, 5)


def test_incremental_update_matches_full_recompute(spark):
    lines = [f"line {number}" for number in range(10_000)]
    before, after, new = compute_fingerprints(
        spark, ["\n".join(lines), "\n".join([*lines[2:], "new"]), "new"]
    )
    rows = [
        (0, before, "new", "line 1\nline 0"),
        (1, before, None, None),
        (2, None, "new", ""),
    ]
    edits_df = make_df(
        spark, rows, "doc_id long, fingerprint binary, inserted string, deleted string"
    )
    assert [row.fingerprint for row in apply_edits(edits_df).collect()] == [
        after,
        before,
        new,
    ]


def test_similarity_approximates_fraction_of_shared_paragraphs(spark):
    rng = Random(0)
    paragraphs, other_paragraphs = (
        [" ".join(words(rng, 30)) for _ in range(20)] for _ in range(2)
    )
    rows = [
        (n, "\n".join(paragraphs), "\n".join(paragraphs[:n] + other_paragraphs[n:]))
        for n in range(21)
    ]
    pairs_df = make_df(spark, rows, "doc_id long, text string, other string")
    actual = compare_fingerprints(pairs_df, ["other"]).collect()
    assert [row.near_other for row in actual] == pytest.approx(
        [n / 20 for n in range(21)], abs=0.15
    )
    assert [row.other_fingerprint for row in actual] == compute_fingerprints(
        spark, [r[2] for r in rows]
    )


def test_similarity_detects_overlap_within_single_paragraph(spark):
    tokens = words(Random(1), 500)
    rows = [(0, " ".join(tokens[:400]), " ".join(tokens[100:]))]
    pairs_df = make_df(spark, rows, "doc_id long, text string, other string")
    assert compare_fingerprints(
        pairs_df, ["other"]
    ).first().near_other == pytest.approx(0.75, abs=0.1)


def test_handles_edge_case_and_empty_input(spark):
    docs_df = make_edge_case_documents(spark)
    actual = compare_fingerprints(
        docs_df.withColumn("copy", docs_df.text), ["copy"]
    ).collect()
    assert [row.doc_id for row in actual] == [row.doc_id for row in docs_df.collect()]
    assert {row.near_copy for row in actual} == {1.0}
    assert [row.doc_id for row in actual if row.fingerprint == bytes(2 * LANES)] == [
        0,
        1,
    ]
    assert compute_fingerprints(spark, []) == []
