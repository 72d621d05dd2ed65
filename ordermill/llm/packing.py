"""Pack tokenised documents into as few fixed-length training sequences as possible.

Spark counts the pieces of each length. An island-model genetic algorithm, with one task per island,
searches for a packing plan for those counts. Between epochs, each island's best plan migrates to
the next island. The pieces are then numbered by length and assigned to the best plan's slots in
that order. The plan covers the whole corpus, but no task holds more than one entry per pattern of
lengths.
"""

import json
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.bpe import ID_BYTES
from ordermill.llm.genetic import Island, Packing, cost
from ordermill.llm.ragged import lengths_to_offsets
from ordermill.operators.ordering import with_sequential_ids
from ordermill.storage.scratch import materialize

CAPACITY = 2048

PIECE_COLUMNS = ["doc_id", "piece", "start", "length", "ids_crc32"]


@dataclass(frozen=True)
class GeneticSearchConfig:
    """Genetic search budget. ``births`` is the number of offspring per island per epoch."""

    islands: int = 6
    population: int = 4
    epochs: int = 3
    births: int = 30
    seed: int = 0


def split_into_pieces(
    encoded: DataFrame, capacity: int = CAPACITY, eos_id: int = 0
) -> DataFrame:
    """Append ``eos_id`` to each row's binary ``ids`` and split them every ``capacity`` tokens.

    Each piece has a ``doc_id``, a ``piece`` index, its ``start`` in the document, a ``length``, its
    ``ids`` and their checksum ``ids_crc32``. Null or empty ids yield one piece of just ``eos_id``.
    """
    eos = F.lit(eos_id.to_bytes(ID_BYTES, "little"))
    step = capacity * ID_BYTES
    with_eos = encoded.select(
        "doc_id", F.coalesce(F.concat("ids", eos), eos).alias("whole")
    )
    chunks = f"transform(sequence(1, length(whole), {step}), at -> substring(whole, at, {step}))"
    return with_eos.selectExpr(
        "doc_id", f"posexplode({chunks}) as (piece, ids)"
    ).selectExpr(
        "doc_id",
        "piece",
        f"piece * {capacity:d}L as start",
        f"length(ids) div {ID_BYTES} as length",
        "crc32(ids) as ids_crc32",
        "ids",
    )


def pack_sequences(
    pieces: DataFrame,
    capacity: int = CAPACITY,
    search: GeneticSearchConfig = GeneticSearchConfig(),
) -> DataFrame:
    """Assign each row from ``split_into_pieces`` a ``sequence_id`` and ``offset``, without gaps.

    ``ids`` is passed through if present; drop it first to get just the plan. Duplicate rows and
    rows with a null ``doc_id`` are packed like any other. Pieces of equal length are assigned to
    slots in hash order, so that adjacent documents are spread across sequences.
    """
    columns = [name for name in [*PIECE_COLUMNS, "ids"] if name in pieces.columns]
    pieces = materialize(
        pieces.select(*columns, F.xxhash64("doc_id", "piece").alias("lot"))
    )
    demand = dict(pieces.groupBy("length").count().take(capacity + 1))
    if not all(length and 0 < length <= capacity for length in demand):
        raise ValueError(f"every piece must have 1 to {capacity} tokens")
    plan = run_genetic_search(pieces.sparkSession, demand, capacity, search)
    first_slots, first_sequence_ids, offsets = _compute_slot_runs(plan)

    def assign_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = batch["place"].to_numpy()
            runs = np.searchsorted(first_slots, slots, side="right") - 1
            sequence_ids = first_sequence_ids[runs] + slots - first_slots[runs]
            arrays = [*batch.select(columns).columns, sequence_ids, offsets[runs]]
            yield pa.record_batch(arrays, [*columns, "sequence_id", "offset"])

    numbered = with_sequential_ids(pieces, ["length", "lot", "ids_crc32"], "place", 0)
    schema = pieces.selectExpr(*columns, "0L as sequence_id", "0L as offset").schema
    return numbered.mapInArrow(assign_slots, schema)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate ``pack_sequences`` rows into ``ids``, ``doc_ids`` and ``offsets`` per sequence."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) as ids",
            "pieces.doc_id as doc_ids",
            "pieces.offset as offsets",
        )
    )


def run_genetic_search(
    spark: SparkSession,
    demand: Mapping[int, int],
    capacity: int,
    search: GeneticSearchConfig,
) -> Packing:
    """Return the best packing found on any island for ``demand``, the item count per length."""
    demand = dict(sorted(demand.items()))

    def make_epoch_udf(epoch: int):
        def evolve_island(table: pa.Table) -> pa.Table:
            island_id = table["island"][0].as_py()
            island = Island(demand, capacity, seed=f"{search.seed} {island_id} {epoch}")
            population = [
                *map(_from_json, sorted(table["plan"].drop_null().to_pylist()))
            ]
            population = population or island.founders(search.population)
            plans = [
                *map(
                    _to_json,
                    island.evolve(population, search.births)[: search.population],
                )
            ]
            rows = [(island_id, plan, False) for plan in plans]
            rows.append(((island_id + 1) % search.islands, plans[0], True))
            return pa.table(list(zip(*rows, strict=True)), table.schema.names)

        return evolve_island

    schema = "island long, plan string, elite boolean"
    plans = spark.range(search.islands).selectExpr(
        "id island", "string(null) plan", "false elite"
    )
    for epoch in range(search.epochs):
        partitioned = plans.withColumn("island", F.col("island").cast("int"))
        partitioned = partitioned.repartitionById(search.islands, F.col("island"))
        plans = partitioned.groupBy("island").applyInArrow(
            make_epoch_udf(epoch), schema
        )
    elites = sorted(row.plan for row in plans.filter("elite").collect())
    return min(map(_from_json, elites), key=cost)


def _to_json(packing: Packing) -> str:
    return json.dumps(sorted(packing.items()))


def _from_json(text: str) -> Packing:
    return Counter({tuple(pattern): count for pattern, count in json.loads(text)})


def _compute_slot_runs(plan: Packing) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the first slot index, first sequence id and offset of each run, by piece length.

    Each position in a pattern defines a run of slots, one per sequence with that pattern.
    """
    runs, seq_id = [], 0
    for pattern, count in sorted(plan.items()):
        starts = lengths_to_offsets(pattern)[:-1]
        runs += [
            (size, seq_id, start, count)
            for size, start in zip(pattern, starts, strict=True)
        ]
        seq_id += count
    _, sequence_ids, offsets, counts = np.array(sorted(runs), np.int64).reshape(-1, 4).T
    return lengths_to_offsets(counts)[:-1], sequence_ids, offsets
