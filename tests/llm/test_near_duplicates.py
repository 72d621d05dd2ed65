"""Tests for sketch accuracy and near-duplicate grouping against exact, brute-force results."""

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from ordermill.llm import hyperminhash
from ordermill.llm import near_duplicates as grouping
from ordermill.llm.hyperminhash import (
    ShingleSets,
    expected_collisions,
    estimate_jaccard,
    compute_sketches,
)
from ordermill.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicates,
)
from ordermill.llm.ragged import lengths_to_offsets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_edge_case_documents,
    connected_components,
    words,
)


def shingles(text: str | None, width: int) -> set[tuple]:
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def brute_force_groups(
    texts: dict[int, str], width: int, threshold_pct: int
) -> dict[int, tuple]:
    sets = {i: shingles(text, width) for i, text in texts.items()}
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(sets.items(), 2)
        if (overlap := len(a & b))
        and 100 * overlap >= threshold_pct * (len(a) + len(b) - overlap)
    ]
    return {
        i: (len(sets[i]), min_id, i == min_id)
        for i, min_id in connected_components(sets, edges).items()
    }


def compute_sketch(*sets: np.ndarray) -> np.ndarray:
    return compute_sketches(
        ShingleSets(
            np.concatenate([*map(np.sort, sets)]), lengths_to_offsets([*map(len, sets)])
        )
    )


def test_shingles_of_short_and_repetitive_texts():
    texts = [
        "",
        " \n",
        "a",
        "a b",
        "A  b\x0bc",
        "a b c a b c a",
        "É é É é",
        "a\xa0b c\x1cd",
    ]
    sets = hyperminhash.build_shingle_sets(pa.array(texts), 3)
    assert sets.sizes.tolist() == [len(shingles(text, 3)) for text in texts]
    assert len(set(sets.hashes)) == len(
        set().union(*(shingles(text, 3) for text in texts))
    )


@pytest.mark.parametrize("size", [40, 1000, 100_000])
def test_estimates_approximate_exact_jaccard_similarity(size):
    hashes = np.random.default_rng(size).integers(0, 2**64, 2 * size, np.uint64)
    shifts = np.array([0, size // 20, size // 3, size])
    base_sketch, *shifted_sketches = compute_sketch(
        hashes[:size], *(hashes[shift : shift + size] for shift in shifts)
    )
    estimates, _ = estimate_jaccard(
        base_sketch, size, np.array(shifted_sketches), np.full(4, size)
    )
    assert estimates == pytest.approx((size - shifts) / (size + shifts), abs=0.08)


def test_expected_collisions_match_observed_mean_for_random_sets():
    registers = compute_sketch(
        *np.random.default_rng(0).integers(0, 2**64, (400, 2000), np.uint64)
    )
    collisions = [((a == b) & (a > 0)).sum() for a, b in combinations(registers, 2)]
    assert np.mean(collisions) == pytest.approx(
        expected_collisions(2000, np.array([2000]))[0], rel=0.1
    )


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(), SimilarityConfig(3, 85, block_documents=8)]
)
def test_groups_match_brute_force(spark, similarity):
    rng = Random(3)

    def replace_words(tokens: list[str], num_edits: int) -> list[str]:
        positions = rng.sample(range(len(tokens)), num_edits)
        return [
            f"new{rng.random()}" if i in positions else word
            for i, word in enumerate(tokens)
        ]

    base_tokens = words(rng, 150)
    texts = [replace_words(base_tokens, rng.randint(0, 7)) for _ in range(200)]
    texts += [replace_words(variant, 1) for variant in texts[:80]]
    chain = [words(rng, 200)]
    for _ in range(25):
        chain.append(replace_words(chain[-1], 3))
    texts += chain + [words(rng, rng.randint(1, 60)) for _ in range(100)]
    texts = [
        *map(" ".join, texts),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        " ".join(base_tokens).upper(),
    ]
    rng.shuffle(texts)
    actual = near_duplicates(make_documents(spark, texts), similarity).collect()
    expected = brute_force_groups(
        dict(enumerate(texts)), similarity.words, similarity.percent
    )
    assert {row.doc_id: row[1:4] for row in actual} == expected


def make_text_variant(replacements: dict[int, str]) -> str:
    return " ".join(replacements.get(i, f"w{i}") for i in range(150))


def test_prunes_outliers_and_second_cluster_without_pairwise_comparison(
    spark, monkeypatch
):
    monkeypatch.setattr(
        grouping, "_apart", lambda _: pytest.fail("strays were compared")
    )
    rng = Random(4)
    second_cluster_edits = {i: f"v{i}" for i in range(9, 150, 25)}
    texts = [make_text_variant({rng.randrange(150): f"a{n}"}) for n in range(80)]
    texts += [
        make_text_variant(second_cluster_edits | {rng.randrange(150): f"b{n}"})
        for n in range(60)
    ]
    texts += [
        make_text_variant(dict.fromkeys(range(3 + n % 15, 150, 25), f"c{n}"))
        for n in range(40)
    ]
    rng.shuffle(texts)
    result_df = near_duplicates(
        make_documents(spark, texts), SimilarityConfig(3, 85, block_documents=16)
    )
    expected = brute_force_groups(dict(enumerate(texts)), 3, 85)
    assert {row.doc_id: row[1:4] for row in result_df.collect()} == expected


def test_groups_outliers_whose_only_match_is_in_distant_block(spark):
    texts = [
        make_text_variant({}),
        *(make_text_variant({5: f"a{n}", 15: f"b{n}"}) for n in range(120)),
    ]
    texts += [
        make_text_variant(dict.fromkeys(range(40 + n, 140, 25), f"c{n}"))
        for n in range(6)
    ]
    assert {
        min_id
        for _, min_id, _ in brute_force_groups(dict(enumerate(texts)), 3, 85).values()
    } == {0}
    result_df = near_duplicates(
        make_documents(spark, texts), SimilarityConfig(3, 85, block_documents=8)
    )
    assert {row.component_id for row in result_df.collect()} == {0}


def test_similarity_threshold_is_inclusive(spark):
    sizes = [("a", 100), ("a", 85), ("b", 100), ("b", 84)]
    texts = [
        " ".join(f"{prefix}{i}" for i in range(size + 2)) for prefix, size in sizes
    ]
    actual = (
        near_duplicates(make_documents(spark, texts), SimilarityConfig(3, 85))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.component_id for row in actual] == [0, 0, 2, 3]


def test_handles_edge_case_and_empty_input(spark):
    docs_df = make_edge_case_documents(spark)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(map(repr, deduplicated_df.collect())) == sorted(
        map(repr, set(docs_df.collect()))
    )
    assert drop_near_duplicates(make_documents(spark, [])).collect() == []
