"""Tests for the genetic bin-packing algorithm and lossless sequence packing."""

import zlib
from collections import Counter
from random import Random

import numpy as np
import pytest

from ordermill.llm.genetic import Island, bin_count_lower_bound
from ordermill.llm.packing import (
    GeneticSearchConfig,
    assemble_sequences,
    run_genetic_search,
    split_into_pieces,
    pack_sequences,
)
from tests.llm.corpus import make_df, with_conflicting_columns

SHORT_SEARCH = GeneticSearchConfig(islands=2, epochs=2, births=5)


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[int]:
    loads = []
    for length in sorted(lengths, reverse=True):
        if feasible_loads := [load for load in loads if load + length <= capacity]:
            loads[loads.index(max(feasible_loads))] += length
        else:
            loads.append(length)
    return loads


def assert_valid_packing(packing: Counter, lengths: list[int], capacity: int) -> None:
    assert sorted(length for bin_ in packing.elements() for length in bin_) == sorted(
        lengths
    )
    assert all(sum(pattern) <= capacity for pattern in packing)


@pytest.mark.parametrize("seed", range(8))
def test_every_individual_packs_every_item_once(seed):
    rng = Random(seed)
    lengths = rng.choices(range(rng.randint(1, 30), 101), k=rng.randint(1, 400))
    island = Island(Counter(lengths), 100, str(seed))
    initial_population = island.founders(4)
    assert sorted(map(sum, initial_population[0].elements())) == sorted(
        best_fit_decreasing(lengths, 100)
    )
    offspring = [
        island.crossover(*rng.choices(initial_population, k=2)) for _ in range(20)
    ]
    evolved = island.evolve(initial_population, 20)
    for packing in [*initial_population, *offspring, *evolved]:
        assert_valid_packing(packing, lengths, 100)
    assert (
        bin_count_lower_bound(Counter(lengths), 100)
        <= evolved[0].total()
        <= initial_population[0].total()
    )


def test_genetic_search_improves_initial_population_to_optimum(spark):
    lengths = Random(1).choices(range(20, 101), k=1000)
    baseline = run_genetic_search(
        spark, Counter(lengths), 150, GeneticSearchConfig(islands=3, epochs=1, births=0)
    )
    config = GeneticSearchConfig(islands=3, births=100)
    evolved = run_genetic_search(spark, Counter(lengths), 150, config)
    assert_valid_packing(evolved, lengths, 150)
    assert -(-sum(lengths) // 150) == evolved.total() < baseline.total()
    assert run_genetic_search(spark, Counter(lengths), 150, config) == evolved


def test_documents_round_trip_through_packed_sequences(spark):
    rng = Random(2)
    lengths = [0, 31, 32, 33, 64, 500, *[7] * 100, *rng.choices(range(50), k=150)]
    docs = {
        i: rng.choices(range(1, 70_000), k=length) for i, length in enumerate(lengths)
    }
    rows = [(i, np.array(ids, "<u4").tobytes()) for i, ids in docs.items()]
    encoded_df = make_df(spark, rows, "doc_id long, ids binary")
    packed_df = pack_sequences(split_into_pieces(encoded_df, 32), 32, SHORT_SEARCH)
    assembled = assemble_sequences(packed_df).collect()
    sequences = {row.sequence_id: np.frombuffer(row.ids, "<u4") for row in assembled}

    rebuilt = {i: [] for i in docs}
    for piece in sorted(packed_df.collect()):
        ids = sequences[piece.sequence_id][piece.offset : piece.offset + piece.length]
        assert (piece.start, piece.ids_crc32) == (
            len(rebuilt[piece.doc_id]),
            zlib.crc32(ids),
        )
        assert piece.start == 32 * piece.piece
        rebuilt[piece.doc_id] += ids.tolist()
    assert rebuilt == {i: [*ids, 0] for i, ids in docs.items()}
    assert max(map(len, sequences.values())) == 32
    assert len(sequences) == -(-(sum(lengths) + len(lengths)) // 32)


def test_handles_nulls_duplicates_and_empty_input(spark):
    rows = [(None, bytes(8)), (1, None), (2, bytes(4)), (2, bytes(4))]
    encoded_df = with_conflicting_columns(
        make_df(spark, rows, "doc_id long, given binary")
    )
    encoded_df = encoded_df.withColumn("ids", encoded_df.given)
    pieces = (
        pack_sequences(split_into_pieces(encoded_df), search=SHORT_SEARCH)
        .orderBy("offset")
        .collect()
    )
    placements = [
        (row.doc_id, row.sequence_id, row.offset, row.length) for row in pieces
    ]
    assert placements == [(None, 0, 0, 3), (2, 0, 3, 2), (2, 0, 5, 2), (1, 0, 7, 1)]
    assert (
        pack_sequences(
            split_into_pieces(encoded_df.limit(0)), search=SHORT_SEARCH
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="1 to 2 tokens"):
        pack_sequences(split_into_pieces(encoded_df), capacity=2)
