"""Exact all-pairs cosine similarity search over embeddings, using dual-tree traversal.

Identical vectors are counted and deduplicated. The distinct vectors are sorted along a cover tree
of landmarks and split into blocks, each with its own cover tree. Consecutive blocks are grouped
into a hierarchy of bounding balls. Spark traverses pairs of balls with the same bounds that a task
uses to compare two blocks: each pair is pruned, accepted in full, or expanded into its child pairs.

Pruning depends on how well the vectors cluster. If they are spread evenly over many dimensions,
nothing is pruned and the cost approaches that of comparing all block pairs. Disk usage stays
linear, because the blocks are then read directly from storage instead of being shuffled.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.components import find_connected_components
from ordermill.llm.cover_tree import (
    TOLERANCE,
    CoverTree,
    chord_distance,
    find_close_groups,
    build_tree_layout,
)
from ordermill.llm.ragged import rows_from_binary
from ordermill.llm.spread import join_lookup
from ordermill.operators.joins import (
    broadcast_if_small,
    null_safe_isin,
    get_shuffle_partitions,
    union_all,
)
from ordermill.operators.ordering import with_row_index
from ordermill.storage.scratch import materialize

THRESHOLD = 0.95
BLOCK_VECTORS = 4096
BLOCKS_PER_FILE = 4
FAN_OUT = 16

# Use a shuffle join only if the average number of candidate pairs per block is at most this.
SHUFFLED_PAIRS_PER_BLOCK = 2

# Approximate size limit of each task's cache of deserialised trees, reused across block pairs.
MAX_CACHE_BYTES = 128 * 2**20

# Landmarks only affect which vectors share a block, never which vectors match.
NUM_LANDMARKS = 512

_BALL_SCHEMA = "dimensions int, centre binary, radius double, size long, member long"
_BLOCK_SCHEMA = (
    f"{_BALL_SCHEMA}, ids array<long>, copies binary, tree binary, points binary"
)
_BLOCK_COLUMNS = ["ids", "copies", "tree", "points"]


class _Block(NamedTuple):
    ids: np.ndarray
    copies: np.ndarray
    tree: CoverTree


class _Forest(NamedTuple):
    """A search index of cover tree blocks and their bounding ball hierarchy.

    ``rows`` maps each input row to its canonical id, ``original``. ``points`` maps each canonical
    id to its block, ``node``.
    """

    rows: DataFrame
    points: DataFrame
    blocks: DataFrame
    levels: list[DataFrame]


def find_embedding_duplicates(
    vectors: DataFrame, threshold: float = THRESHOLD, block_vectors: int = BLOCK_VECTORS
) -> DataFrame:
    """Return ``n_links``, ``component_id`` and ``kept`` for each (``vec_id``, ``embedding``) row.

    ``n_links`` counts the other rows with a cosine similarity of at least ``threshold``, computed
    in double precision. ``component_id`` is the minimum id in the connected component, and the row
    with that id is kept. Rows with a null id, or a null, zero or non-finite vector, match nothing
    and are kept. Vectors of different dimensions never match. Duplicate rows match each other.
    """
    forest = _build_forest(vectors, block_vectors)
    block_pairs, accepted_matches = _traverse_forest(forest, threshold, take_whole=True)

    def summarise_matches(left: _Block, right: _Block) -> Iterator[pa.RecordBatch]:
        ids = np.concatenate([left.ids, right.ids])
        offset = 0 if left is right else len(left.ids)
        match_counts = np.zeros(len(ids), np.int64)
        labels = ids.copy()
        for left_idx, right_idx in find_close_groups(left.tree, right.tree, threshold):
            match_counts[left_idx] += right.copies[right_idx].sum()
            match_counts[right_idx + offset] += (
                left.copies[left_idx].sum() if offset else 0
            )
            group_labels = labels[np.concatenate([left_idx, right_idx + offset])]
            if group_labels.min() < group_labels.max():
                labels[np.isin(labels, group_labels)] = group_labels.min()
        columns = [column[match_counts > 0] for column in (ids, match_counts, labels)]
        yield pa.record_batch(columns, ["original", "links", "partner"])

    matches = _compare_blocks(
        forest,
        block_pairs,
        summarise_matches,
        "original long, links long, partner long",
    )
    matches = materialize(union_all([matches, *accepted_matches]))
    components = find_connected_components(
        matches.select("original", "partner"), "original"
    )
    totals = matches.groupBy("original").agg(F.sum("links").alias("links"))
    return join_lookup(
        forest.rows, totals.join(components, "original", "left"), "original"
    ).selectExpr(
        "vec_id",
        "coalesce(links - 1, 0) as n_links",
        "coalesce(component_id, original, vec_id) as component_id",
        "coalesce(component_id, original, vec_id) <=> vec_id as kept",
    )


def find_similar_pairs(
    vectors: DataFrame, threshold: float = THRESHOLD, block_vectors: int = BLOCK_VECTORS
) -> DataFrame:
    """Return each matching pair of distinct vectors once: ``vec_id`` < ``other_id``, ``cosine``.

    Identical vectors are represented by their minimum id. A dense cluster produces quadratically
    many pairs, so use ``find_embedding_duplicates`` unless you need the pairs themselves.
    """

    def emit_pairs(left: _Block, right: _Block) -> Iterator[pa.RecordBatch]:
        for left_idx, right_idx in find_close_groups(left.tree, right.tree, threshold):
            cosines = left.tree.points[left_idx] @ right.tree.points[right_idx].T
            a, b = np.meshgrid(left.ids[left_idx], right.ids[right_idx], indexing="ij")
            dedup_mask = (a < b) | (left is not right)
            columns = [
                np.minimum(a, b)[dedup_mask],
                np.maximum(a, b)[dedup_mask],
                cosines[dedup_mask],
            ]
            yield pa.record_batch(columns, ["vec_id", "other_id", "cosine"])

    forest = _build_forest(vectors, block_vectors)
    block_pairs, _ = _traverse_forest(forest, threshold, take_whole=False)
    return _compare_blocks(
        forest, block_pairs, emit_pairs, "vec_id long, other_id long, cosine double"
    )


def _l2_normalise(points: np.ndarray) -> np.ndarray:
    points = points / np.abs(points).max(axis=1, keepdims=True).astype(float)
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def _build_forest(vectors: DataFrame, block_vectors: int) -> _Forest:
    is_valid = F.expr(
        "vec_id is not null and exists(embedding, x -> x != 0)"
        " and forall(embedding, x -> coalesce(abs(x) < double('infinity'), false))"
    )
    # Identify exact duplicates by two hashes, so that joins don't have to carry the vector.
    hashed = vectors.select(
        F.col("vec_id").cast("long"),
        "embedding",
        F.when(is_valid, F.xxhash64("embedding"))
        .otherwise(F.xxhash64("vec_id"))
        .alias("digest"),
        F.when(is_valid, F.xxhash64(F.lit(1), "embedding")).alias("check"),
    )
    keys = materialize(hashed.drop("embedding"))
    valid = hashed.filter("check is not null")
    canonical_id = F.min("vec_id").alias("original")
    canonical_ids = (
        keys.filter("check is not null").groupBy("digest", "check").agg(canonical_id)
    )
    canonical_ids = materialize(canonical_ids)
    ids_by_digest = canonical_ids.groupBy("digest").agg(
        F.map_from_entries(F.collect_list(F.struct("check", "original"))).alias(
            "originals"
        )
    )
    rows = join_lookup(keys, ids_by_digest, "digest").selectExpr(
        "vec_id", "originals[check] as original"
    )
    distinct_vectors = (
        valid.groupBy("digest", "check", "embedding")
        .agg(canonical_id, F.count("*").alias("copies"))
        .selectExpr(
            "original", "copies", "digest", "embedding", "size(embedding) as dimensions"
        )
    )
    landmark_ids = [
        row.original for row in canonical_ids.orderBy("digest").take(NUM_LANDMARKS)
    ]
    assigned = _assign_landmarks(
        distinct_vectors,
        valid.filter(null_safe_isin("vec_id", landmark_ids)).distinct(),
    )
    blocks = _build_blocks(assigned, canonical_ids.count(), block_vectors)

    levels = [materialize(blocks.drop(*_BLOCK_COLUMNS))]
    num_blocks = levels[0].count()
    while FAN_OUT ** (len(levels) - 1) < num_blocks:
        levels.append(_build_parent_balls(levels[-1]))
    points = blocks.selectExpr("dimensions", "node", "explode(ids) as original")
    return _Forest(rows, points, blocks, levels)


def _assign_landmarks(vectors: DataFrame, landmark_vectors: DataFrame) -> DataFrame:
    """Add the depth-first index of the nearest ``landmark`` and the ``distance`` to it."""
    sample = [
        row.embedding for row in landmark_vectors.orderBy("digest").take(NUM_LANDMARKS)
    ]
    landmarks_by_dim = {}
    for dim in {len(vector) for vector in sample}:
        points = _l2_normalise(
            np.array([vector for vector in sample if len(vector) == dim])
        )
        landmarks_by_dim[dim] = points[build_tree_layout(points, top_radius=1.0)[0]]

    def add_nearest_landmark(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nearest = np.zeros(len(batch), np.int64)
            distances = np.zeros(len(batch))
            for dim, landmarks in landmarks_by_dim.items():
                mask = batch["dimensions"].to_numpy() == dim
                points = (
                    batch["embedding"]
                    .filter(mask)
                    .flatten()
                    .to_numpy()
                    .reshape(-1, dim)
                )
                cosines = _l2_normalise(points) @ landmarks.T
                nearest[mask], distances[mask] = cosines.argmax(axis=1), chord_distance(
                    cosines.max(axis=1)
                )
            yield batch.append_column("landmark", nearest).append_column(
                "distance", distances
            )

    schema = vectors.selectExpr("*", "0L as landmark", "0D as distance").schema
    return vectors.mapInArrow(add_nearest_landmark, schema)


def _build_blocks(vectors: DataFrame, count: int, block_vectors: int) -> DataFrame:
    """Sort ``count`` vectors and split them into blocks, each with a bounding ball and ``node``."""

    def split_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (batches := list(batches)):
            return
        table = pa.Table.from_batches(batches)
        for dim in np.unique(dims := table["dimensions"].to_numpy()):
            indices = np.flatnonzero(dims == dim)
            for block_indices in np.array_split(
                indices, math.ceil(len(indices) / block_vectors)
            ):
                block = table.slice(
                    block_indices[0], len(block_indices)
                ).combine_chunks()
                yield from _build_group_row(
                    block, ["dimensions"], _build_block(block)
                ).to_batches()

    sort_columns = ["dimensions", "landmark", "distance", "digest"]
    num_files = max(math.ceil(count / (block_vectors * BLOCKS_PER_FILE)), 1)
    sorted_vectors = vectors.repartitionByRange(
        num_files, *sort_columns
    ).sortWithinPartitions(*sort_columns)
    return with_row_index(
        sorted_vectors.mapInArrow(split_partition, _BLOCK_SCHEMA), "node", 0
    )


def _build_parent_balls(balls: DataFrame) -> DataFrame:
    """Merge consecutive balls into parents, each with a centre, radius, row count and member id."""

    def build_parent(children: pa.Table) -> pa.Table:
        return _build_group_row(
            children, ["node", "dimensions"], _merge_child_balls(children)
        )

    grouped = (
        balls.withColumn("node", F.expr(f"node div {FAN_OUT}"))
        .repartition(get_shuffle_partitions(balls), "dimensions", "node")
        .groupBy("dimensions", "node")
    )
    return materialize(grouped.applyInArrow(build_parent, f"node long, {_BALL_SCHEMA}"))


def _build_group_row(group: pa.Table, keys: list[str], values: dict) -> pa.Table:
    columns = {name: [value] for name, value in values.items()}
    return pa.table({name: group[name][:1] for name in keys} | columns)


def _compute_bounding_ball(
    centres: np.ndarray, radii: np.ndarray, sizes: np.ndarray, ids: np.ndarray
) -> dict:
    centre = centres.mean(axis=0)
    radius = (np.linalg.norm(centres - centre, axis=1) + radii).max()
    return {
        "centre": centre.tobytes(),
        "radius": radius,
        "size": sizes.sum(),
        "member": ids.min(),
    }


def _build_block(block: pa.Table) -> dict:
    """Serialise a block, storing raw vectors because float32 input doubles in size if normalised."""
    raw_vectors = (
        block["embedding"].chunk(0).flatten().to_numpy().reshape(len(block), -1)
    )
    raw_vectors = raw_vectors.astype(np.result_type(raw_vectors, np.float32))
    points = _l2_normalise(raw_vectors)
    order, first_levels = build_tree_layout(points)
    ids = block["original"].to_numpy()[order]
    copies = block["copies"].to_numpy()[order]
    arrays = {"copies": copies, "tree": first_levels, "points": raw_vectors[order]}
    ball = _compute_bounding_ball(points, np.zeros(len(points)), copies, ids)
    return (
        ball
        | {"ids": ids}
        | {name: values.tobytes() for name, values in arrays.items()}
    )


def _read_block(record: pa.StructScalar) -> _Block:
    ids = record["ids"].values.to_numpy()
    dim = record["dimensions"].as_py()
    copies, tree, vector_bytes = (
        record[name].as_py() for name in ("copies", "tree", "points")
    )
    points = _l2_normalise(
        np.frombuffer(
            vector_bytes, f"f{len(vector_bytes) // (len(ids) * dim)}"
        ).reshape(-1, dim)
    )
    return _Block(
        ids, np.frombuffer(copies, "i8"), CoverTree(points, np.frombuffer(tree, "u1"))
    )


def _merge_child_balls(children: pa.Table) -> dict:
    children = children.sort_by("member")
    centres = rows_from_binary(children["centre"].combine_chunks(), "f8")
    return _compute_bounding_ball(
        centres, *(children[name].to_numpy() for name in ("radius", "size", "member"))
    )


def _distances(centres: pa.Array, others: pa.Array) -> pa.Array:
    pairs = zip(centres.to_pylist(), others.to_pylist(), strict=True)
    return pa.array(
        [np.linalg.norm(np.frombuffer(a) - np.frombuffer(b)) for a, b in pairs], "f8"
    )


def _traverse_forest(
    forest: _Forest, threshold: float, take_whole: bool
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the block pairs the bounds cannot resolve, and the matches of fully accepted pairs."""
    if not -1 < threshold < 1:
        raise ValueError("the threshold must lie between -1 and 1")
    max_distance = float(chord_distance(threshold))
    distance_udf = F.arrow_udf(_distances, "double")
    accepted_matches = []
    pairs = forest.levels[-1].selectExpr("dimensions", "node as low", "node as high")
    for height in reversed(range(len(forest.levels) - 1)):
        ball = "struct(node, centre, radius, size, member)"
        for side, name in (("low", "a"), ("high", "b")):
            parent = f"node div {FAN_OUT} as {side}"
            children = forest.levels[height].selectExpr(
                "dimensions", parent, f"{ball} as {name}"
            )
            pairs = pairs.join(children, ["dimensions", side])
        distance = F.col("gap")
        radius_sum = F.col("a.radius") + F.col("b.radius") + TOLERANCE
        candidates = materialize(
            pairs.filter("a.node <= b.node")
            .withColumn("gap", distance_udf("a.centre", "b.centre"))
            .filter(distance - radius_sum <= max_distance)
            .select(
                "dimensions",
                *(F.col(name).dropFields("centre").alias(name) for name in "ab"),
                ((distance + radius_sum <= max_distance) & F.lit(take_whole)).alias(
                    "whole"
                ),
            )
        )
        accepted_matches.append(
            _link_accepted_ball_pairs(candidates.filter("whole"), forest.points, height)
        )
        pairs = candidates.filter("not whole").selectExpr(
            "dimensions", "a.node low", "b.node high"
        )
    return pairs, accepted_matches


def _link_accepted_ball_pairs(
    pairs: DataFrame, points: DataFrame, height: int
) -> DataFrame:
    """Return match counts and edges for fully accepted ball pairs.

    Every point matches the entire other ball, so an edge to one of its members is enough.
    """
    directed = pairs.selectExpr(
        "dimensions",
        "inline(array_distinct(array(struct(a, b), struct(b as a, a as b))))",
    )
    block_ids = f"explode(sequence(node * {FAN_OUT**height}, (node + 1) * {FAN_OUT**height} - 1))"
    block_matches = (
        directed.groupBy("dimensions", "a.node")
        .agg(F.sum("b.size").alias("links"), F.min("b.member").alias("partner"))
        .selectExpr("dimensions", f"{block_ids} as node", "links", "partner")
    )
    point_matches = points.join(block_matches, ["dimensions", "node"]).select(
        "original", "links", "partner"
    )
    return point_matches.union(pairs.selectExpr("a.member", "0L", "b.member"))


def _compare_blocks(
    forest: _Forest,
    block_pairs: DataFrame,
    compare: Callable[[_Block, _Block], Iterator],
    schema: str,
) -> DataFrame:
    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cache = {}

        def get_block(record: pa.StructScalar) -> _Block:
            if (node := record["node"].as_py()) not in cache:
                if (
                    sum(block.tree.points.nbytes for block in cache.values())
                    > MAX_CACHE_BYTES
                ):
                    cache.clear()
                cache[node] = _read_block(record)
            return cache[node]

        for a, b in (
            pair for batch in batches for pair in zip(*batch.columns, strict=True)
        ):
            yield from compare(get_block(a), get_block(b))

    return (
        _load_block_pairs(forest, block_pairs)
        .select("a", "b")
        .mapInArrow(process_partition, schema)
    )


def _load_block_pairs(forest: _Forest, block_pairs: DataFrame) -> DataFrame:
    """Load blocks ``a`` and ``b`` for each candidate pair.

    A shuffle join writes a block once per pair it belongs to. With many pairs, use a nested loop
    join instead: each task reads two splits of the stored blocks and filters for its pairs.
    """
    block = F.struct("dimensions", "node", *_BLOCK_COLUMNS)
    left_blocks = forest.blocks.select(F.col("node").alias("low"), block.alias("a"))
    right_blocks = forest.blocks.select(F.col("node").alias("high"), block.alias("b"))
    num_pairs = block_pairs.count()
    if num_pairs <= SHUFFLED_PAIRS_PER_BLOCK * forest.levels[0].count():
        return block_pairs.join(left_blocks, "low").join(right_blocks, "high")
    candidates = block_pairs.groupBy("low").agg(
        F.collect_list("high").alias("partners")
    )
    left_blocks = left_blocks.join(broadcast_if_small(candidates, num_pairs), "low")
    return left_blocks.join(
        right_blocks.hint("shuffle_replicate_nl"),
        F.expr("array_contains(partners, high)"),
    )
