"""Cluster near-duplicate documents by the Jaccard similarity of their word shingles.

1. Sketch every text in one pass. Link documents with identical sets and keep one representative.
2. Assign documents to LSH buckets by band key. Only those that share a bucket are read again.
3. Split these candidates into blocks of bounded size, keeping bucket members adjacent. Each task
   processes a tile: the documents from one or two blocks that share a bucket. It estimates
   similarity from the sketches, verifies it on the full sets, and returns only the edges needed to
   connect each component.
4. Compare only adjacent blocks of a bucket first, which connects a large cluster of duplicates at
   linear cost.
5. The remaining components can only match through shingles that occur in several components.
   Count those, again at linear cost, to prune most outliers and clusters that can have no match.
6. Compare the remaining candidates with the rest of their bucket, so no bucket is capped. This
   step costs the number of candidates times the size of their bucket.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.llm import hyperminhash
from ordermill.llm.components import find_connected_components
from ordermill.llm.hyperminhash import (
    ShingleSets,
    compute_band_keys,
    estimate_jaccard,
    build_shingle_sets,
    compute_sketches,
)
from ordermill.llm.ragged import (
    from_binary,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    to_binary,
)
from ordermill.llm.spread import join_lookup_adaptive, salted_join, with_prefix_sums
from ordermill.llm.texts import map_slices, map_texts
from ordermill.operators.joins import broadcast_if_small, get_shuffle_partitions
from ordermill.storage.scratch import materialize

# Skip exact verification if a pair's estimate is this many standard errors below the threshold.
ESTIMATE_MARGIN = 5


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if their ``words``-word shingles reach a Jaccard similarity of ``percent``.

    ``block_documents`` and ``block_shingles`` limit the work per task and don't affect the result.
    """

    words: int = 5
    percent: int = 80
    block_documents: int = 512
    block_shingles: int = 1 << 20

    def bands(self, registers: np.ndarray) -> np.ndarray:
        return compute_band_keys(
            registers, hyperminhash.choose_band_width(self.percent / 100)
        )


def near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` (its smallest id) and ``kept`` for each ``doc_id``.

    Texts without words match nothing. Rows with a null id also match nothing and are kept. Rows
    that share an id count as one document, represented by one of their texts, and ``n_rows`` holds
    their count.
    """
    signatures = _compute_signatures(docs, config)
    exact_edges = signatures.select("doc_id", "original")
    members = _find_bucket_members(
        signatures.filter("doc_id = original and n_shingles > 0")
    )
    sets = _materialize_shingle_sets(docs, signatures, members, config)

    labelled = sets.withColumn("component_id", F.col("doc_id"))
    blocks = _group_bucket_blocks(members, labelled, config)
    edges = _find_similarity_edges(
        blocks, _pair_adjacent_blocks(blocks), labelled, config
    )
    components = find_connected_components(exact_edges.union(edges), "doc_id")
    unresolved = _find_unresolved_members(members, blocks, components)
    if not unresolved.isEmpty():
        unresolved = _prune_candidates(unresolved, sets, config)
    if not unresolved.isEmpty():
        labelled = _with_groups(sets, unresolved)
        blocks = _group_bucket_blocks(unresolved, labelled, config)
        components = find_connected_components(
            components.union(
                _find_similarity_edges(blocks, _apart(blocks), labelled, config)
            ),
            "doc_id",
        )
    return signatures.join(components, "doc_id", "left").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component_id, doc_id) as component_id",
        "coalesce(component_id = doc_id, true) as kept",
        "n_rows",
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per component, the one with the smallest ``doc_id``, preserving all columns."""
    clusters = near_duplicates(docs, config).filter("doc_id is not null")
    duplicates = materialize(
        clusters.filter("not kept or n_rows > 1").select("doc_id", "kept")
    )
    deduplicated = docs.join(
        broadcast_if_small(duplicates.select("doc_id")), "doc_id", "left_anti"
    )
    repeated_ids = duplicates.filter("kept").select("doc_id")
    if not repeated_ids.isEmpty():
        repeated_rows = docs.join(
            broadcast_if_small(repeated_ids), "doc_id", "left_semi"
        )
        deduplicated = deduplicated.union(repeated_rows.dropDuplicates(["doc_id"]))
    return deduplicated.select(*(f"`{name}`" for name in docs.columns))


def _hash_sets(sets: ShingleSets) -> np.ndarray:
    """Return each set's 128-bit hash as two 64-bit halves."""
    digests = map(xxhash.xxh3_128_digest, np.split(sets.hashes, sets.offsets[1:-1]))
    return np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2).T


def _compute_signatures(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each document's band keys and ``original``, the smallest id with an identical set."""

    def summarise_texts(texts: pa.Array) -> list:
        sets = build_shingle_sets(texts, config.words)
        keys = config.bands(compute_sketches(sets))
        offsets = pa.array(np.arange(0, keys.size + 1, keys.shape[1]), pa.int32())
        return [
            *_hash_sets(sets),
            sets.sizes,
            pa.ListArray.from_arrays(offsets, keys.ravel()),
        ]

    schema = "digest long, check long, n_shingles long, buckets array<long>"
    rows = map_texts(
        docs.selectExpr("bigint(doc_id) as doc_id", "text"), summarise_texts, schema
    )
    signatures = materialize(
        rows.groupBy("doc_id", F.expr("if(doc_id is null, digest, 0) as nameless"))
        .agg(
            F.min(F.struct(rows.columns[1:])).alias("summary"),
            F.count("*").alias("n_rows"),
        )
        .select("doc_id", "summary.*", "n_rows")
    )
    min_ids = (
        signatures.filter("doc_id is not null and n_shingles > 0")
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("first"),
            F.min_by("check", "doc_id").alias("first_check"),
            F.count("*").alias("size"),
        )
        .filter("size > 1")
        .drop("size")
    )
    original = F.expr("if(check = first_check, first, doc_id)")
    joined = join_lookup_adaptive(signatures, min_ids, "digest", "left").withColumn(
        "original", original
    )
    return materialize(joined.drop("check", "first", "first_check"))


def _find_bucket_members(representatives: DataFrame) -> DataFrame:
    """Return the members of each multi-document ``bucket``, with its smallest id as ``anchor``."""
    entries = representatives.selectExpr("explode(buckets) as bucket", "doc_id")
    shared_buckets = (
        entries.groupBy("bucket")
        .agg(F.min("doc_id").alias("anchor"), F.count("*").alias("size"))
        .filter("size > 1")
        .drop("size")
    )
    return materialize(join_lookup_adaptive(entries, shared_buckets, "bucket"))


def _materialize_shingle_sets(
    docs: DataFrame, signatures: DataFrame, members: DataFrame, config: SimilarityConfig
) -> DataFrame:
    def shingle_texts(texts: pa.Array) -> list:
        sets = build_shingle_sets(texts, config.words)
        return [_hash_sets(sets)[0], sets.sizes, to_binary(*sets)]

    anchors = members.groupBy("doc_id").agg(F.min("anchor").alias("anchor"))
    candidates = materialize(
        signatures.select("doc_id", "digest").join(anchors, "doc_id")
    )
    texts = docs.selectExpr("bigint(doc_id) as doc_id", "text")
    texts = texts.join(broadcast_if_small(candidates), "doc_id")
    shingled = map_texts(
        texts,
        shingle_texts,
        "own long, n_shingles long, hashes binary",
        candidates.columns,
    )
    return materialize(
        shingled.filter("own = digest").drop("own", "digest").dropDuplicates(["doc_id"])
    )


def _group_bucket_blocks(
    members: DataFrame, sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Collect ``members`` by bucket and ``block``. ``sole`` is their component, or null if mixed."""
    min_weight = config.block_shingles // config.block_documents
    doc_blocks = with_prefix_sums(
        sets.select("anchor", "component_id", "doc_id", "n_shingles"),
        ["anchor", "component_id", "doc_id"],
        {"before": F.greatest("n_shingles", F.lit(min_weight))},
    ).withColumn("block", F.expr(f"before div {config.block_shingles:d}"))
    return materialize(
        members.select("bucket", "doc_id")
        .join(doc_blocks, "doc_id")
        .groupBy("bucket", "block")
        .agg(
            F.collect_list("doc_id").alias("members"),
            F.expr(
                "if(min(component_id) = max(component_id), min(component_id), null) as sole"
            ),
        )
    )


def _pair_adjacent_blocks(blocks: DataFrame) -> DataFrame:
    """Pair each block of a bucket with the previous one, and with itself if it spans components."""
    previous = F.lag("block").over(Window.partitionBy("bucket").orderBy("block"))
    partners = F.array_compact(
        F.array(previous, F.when(F.isnull("sole"), F.col("block")))
    )
    paired = blocks.withColumn("partners", partners)
    return paired.selectExpr("bucket", "explode(partners) as low", "block as high")


def _find_unresolved_members(
    members: DataFrame, blocks: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the members of buckets that span several components and have uncompared blocks.

    ``stray`` flags members outside their bucket's largest component.
    """
    large_buckets = (
        blocks.groupBy("bucket").count().filter("count > 2").select("bucket")
    )
    labelled = materialize(
        join_lookup_adaptive(members, large_buckets, "bucket")
        .join(components, "doc_id", "left")
        .selectExpr(
            "bucket", "doc_id", "coalesce(component_id, doc_id) as component_id"
        )
    )
    sizes = labelled.groupBy("bucket", "component_id").count()
    main_id = F.expr(
        "if(count(*) > 1, max(struct(count, component_id)).component_id, null) as main"
    )
    largest = sizes.groupBy("bucket").agg(main_id).filter("main is not null")
    is_outlier = "component_id != main as stray"
    return materialize(
        join_lookup_adaptive(labelled, largest, "bucket").selectExpr(
            *labelled.columns, is_outlier
        )
    )


def _find_multi_group_buckets(members: DataFrame) -> DataFrame:
    spans_components = F.expr("min(component_id) < max(component_id) as several")
    return (
        members.groupBy("bucket")
        .agg(spans_components)
        .filter("several")
        .select("bucket")
    )


def _compute_shingle_group_ranges(sets: DataFrame) -> DataFrame:
    """Compute each shingle's minimum (``low``) and maximum (``high``) component id per batch.

    ``users`` lists its documents if they share one component and any is flagged ``stray``.
    """
    aggs = (
        ("component_id", "min"),
        ("component_id", "max"),
        ("stray", "any"),
        ("doc_id", "list"),
    )

    def aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, offsets = from_binary(batch["hashes"], "<i8")
            table = pa.Table.from_batches([batch]).drop_columns("hashes")
            table = table.take(parent_indices(np.diff(offsets))).append_column(
                "shingle", pa.array(hashes)
            )
            stats = table.group_by("shingle", use_threads=False).aggregate(aggs)
            stats = stats.rename_columns(["shingle", "low", "high", "stray", "users"])
            yield from stats.to_batches()

    schema = "shingle long, low long, high long, stray boolean, users array<long>"
    ranges = sets.select("doc_id", "component_id", "stray", "hashes").mapInArrow(
        aggregate, schema
    )
    return materialize(
        ranges.withColumn("users", F.expr("if(low = high and stray, users, null)"))
    )


def _count_cross_group_shingles(sets: DataFrame) -> DataFrame:
    """Return an upper bound on how many shingles each document shares with other components."""
    ranges = _compute_shingle_group_ranges(sets)
    common = (
        ranges.groupBy("shingle")
        .agg(F.expr("min(low) < max(high) as common"))
        .filter("common")
    )
    outlier_shingles = join_lookup_adaptive(
        ranges.filter("users is not null"), common, "shingle", "left"
    )
    return (
        sets.selectExpr("doc_id", "n_shingles", "n_shingles as shareable")
        .union(
            outlier_shingles.filter("common is null").selectExpr(
                "explode(users)", "0L", "-1L"
            )
        )
        .groupBy("doc_id")
        .agg(*(F.sum(name).alias(name) for name in ("n_shingles", "shareable")))
    )


def _prune_candidates(
    unresolved: DataFrame, sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Drop members that cannot match any other component in their bucket.

    The Jaccard upper bound assumes the bucket's smallest set has all a member's shareable shingles.
    """

    def may_match(other_size: str) -> str:
        union_size = f"n_shingles + greatest({other_size} - shareable, 0)"
        return f"100 * shareable >= {config.percent:d} * ({union_size})"

    bounds = _count_cross_group_shingles(_with_groups(sets, unresolved)).filter(
        may_match("0")
    )
    members = join_lookup_adaptive(unresolved, bounds, "doc_id")
    min_sizes = members.groupBy("bucket").agg(F.min("n_shingles").alias("smallest"))
    candidates = join_lookup_adaptive(members, min_sizes, "bucket").filter(
        may_match("smallest")
    )
    candidates = materialize(candidates.select(unresolved.columns))
    return join_lookup_adaptive(
        candidates, _find_multi_group_buckets(candidates), "bucket"
    )


def _with_groups(sets: DataFrame, unresolved: DataFrame) -> DataFrame:
    labels = unresolved.groupBy("doc_id", "component_id").agg(
        F.max("stray").alias("stray")
    )
    return join_lookup_adaptive(sets, labels, "doc_id")


def _apart(blocks: DataFrame) -> DataFrame:
    """Pair each block not entirely in its bucket's main component with all blocks of that bucket.

    Pairs that already lie within a single component are skipped.
    """
    blocks = blocks.select("bucket", "block", "sole")
    main_ids = blocks.groupBy("bucket").agg(
        F.mode("sole", deterministic=True).alias("main")
    )
    outliers = blocks.join(main_ids, "bucket").filter("sole is null or sole != main")
    return (
        salted_join(
            outliers, blocks.toDF("bucket", "other", "other_sole"), ["bucket"], "inner"
        )
        .filter("coalesce(sole != other_sole, true)")
        .selectExpr(
            "bucket", "least(block, other) as low", "greatest(block, other) as high"
        )
        .distinct()
    )


def _find_similarity_edges(
    blocks: DataFrame, tiles: DataFrame, sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return edges between similar bucket members in each tile's ``low`` and ``high`` blocks.

    A large tile gets its own partition key. Small ones are co-located with the diagonal tile of
    their ``high`` block.
    """

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("side", "ascending"), ("doc_id", "ascending")])
        sides = tile["side"].to_numpy()
        ids = tile["doc_id"].to_numpy()
        tile_sets = ShingleSets(*from_binary(tile["hashes"].combine_chunks(), "<u8"))
        labels = tile["component_id"].to_numpy().copy()
        pairs = _find_spanning_pairs(
            tile_sets, labels, np.searchsorted(sides, sides[-1]), config
        )
        return pa.table(
            list(ids[np.array(pairs, np.int64).reshape(-1, 2).T]), ["left", "right"]
        )

    def collect_ids(condition: str) -> Column:
        return F.expr(
            f"array_distinct(flatten(collect_list(members) filter (where {condition})))"
        )

    is_large = 2 * F.size(F.flatten("sides")) > config.block_documents
    return (
        tiles.withColumn("block", F.explode(F.array_distinct(F.array("low", "high"))))
        .join(blocks, ["bucket", "block"])
        .groupBy("low", "high")
        .agg(
            F.array(collect_ids("block = low"), collect_ids("block != low")).alias(
                "sides"
            )
        )
        .withColumn("company", F.when(is_large, F.col("low")).otherwise(F.col("high")))
        .selectExpr("company", "low", "high", "posexplode(sides) as (side, members)")
        .selectExpr("company", "low", "high", "side", "explode(members) as doc_id")
        .join(sets.select("doc_id", "component_id", "hashes"), "doc_id")
        .repartition(get_shuffle_partitions(sets), "company", "high")
        .groupBy("company", "high", "low")
        .applyInArrow(find_tile_edges, "left long, right long")
    )


def _find_spanning_pairs(
    sets: ShingleSets, labels: np.ndarray, split: int, config: SimilarityConfig
) -> list[tuple[int, int]]:
    """Return verified pairs that each merge two components, updating ``labels`` in place.

    The sets from ``split`` on are compared with those before it, or with each other if it is 0.
    """
    registers = compute_sketches(sets)
    sizes = sets.sizes
    threshold = config.percent / 100
    bands = config.bands(registers)
    _, codes, doc_freq = np.unique(sets.hashes, return_inverse=True, return_counts=True)
    # A shingle that occurs in only one set can't be shared, which rules out most outliers.
    max_overlap = np.add.reduceat(
        doc_freq[codes] > 1, sets.offsets[:-1], dtype=np.int64
    )
    last_seen_in = np.full(len(doc_freq), -1)
    pairs = []

    def filter_similar(i: int, others: np.ndarray, overlap: np.ndarray) -> np.ndarray:
        return others[
            100 * overlap >= config.percent * (sizes[i] + sizes[others] - overlap)
        ]

    def find_candidates(i: int) -> np.ndarray:
        """Return the sets that share a band with set ``i`` and may match, highest estimate first."""
        others = np.flatnonzero(labels[: split or i] != labels[i])
        others = filter_similar(
            i, others, np.minimum(max_overlap[i], max_overlap[others])
        )
        if not len(others := others[(bands[others] == bands[i]).any(axis=1)]):
            return others
        estimates, n = estimate_jaccard(
            registers[i], sizes[i], registers[others], sizes[others]
        )
        likely = estimates + 1 / n >= threshold - ESTIMATE_MARGIN * np.sqrt(
            threshold * (1 - threshold) / n
        )
        return others[likely][np.argsort(-estimates[likely], kind="stable")]

    def verify_candidates(i: int, others: np.ndarray) -> np.ndarray:
        last_seen_in[codes[sets.offsets[i] : sets.offsets[i + 1]]] = i
        is_shared = (
            last_seen_in[codes[concat_ranges(sets.offsets[others], sizes[others])]] == i
        )
        overlap = np.add.reduceat(
            is_shared, lengths_to_offsets(sizes[others])[:-1], dtype=np.int64
        )
        return filter_similar(i, others, overlap)

    for i in range(split, len(labels)):
        # Verify the top candidate alone first, as its component usually contains the rest.
        others, batch_size = find_candidates(i), 1
        while len(others := others[labels[others] != labels[i]]):
            for j in verify_candidates(i, others[:batch_size]):
                if labels[j] != labels[i]:
                    labels[labels == labels[j]] = labels[i]
                    pairs.append((i, j))
            others, batch_size = others[batch_size:], 8 * batch_size
    return pairs
