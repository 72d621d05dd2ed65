"""Homomorphic multiset hashes of the paragraphs of a text.

Each paragraph is hashed to a wide vector, and a text's fingerprint is the sum of these vectors
modulo 2^16 (Bellare and Micciancio's lattice hash). The fingerprint depends on paragraph counts
but not on their order, and a paragraph can be inserted or deleted without reading the others.

A paragraph is a non-empty line. Null or empty text has an all-zero fingerprint.

The identity lanes are uniformly random and distinguish different multisets. They protect against
accidental collisions, not adversarial ones. The similarity lanes count a paragraph's word shingles
using signed feature hashing. Their cosine similarity estimates the fraction of shared shingles to
within about 0.07, so an edited paragraph still matches partially. They overflow if a paragraph is
repeated thousands of times, which only makes the similarity estimate less accurate.
"""

from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from hashlib import shake_128
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.hyperminhash import build_shingle_sets
from ordermill.llm.ragged import parent_indices, rows_from_binary, rows_to_binary
from ordermill.llm.texts import map_slices, map_texts, sanitise_text

LANE_TYPE = "<u2"
IDENTITY_LANES = 64
SIMILARITY_LANES = 192
LANES = IDENTITY_LANES + SIMILARITY_LANES

SHINGLE_WORDS = 3
PARAGRAPH_BATCH_SIZE = 4096


def _count_paragraphs(texts: pa.Array) -> list[Counter]:
    encoded = texts.cast(pa.binary()).to_pylist()
    return [Counter(filter(None, text.splitlines())) for text in encoded]


def _hash_paragraphs(paragraphs: pa.Array) -> np.ndarray:
    digests = (
        shake_128(paragraph).digest(2 * IDENTITY_LANES)
        for paragraph in paragraphs.to_pylist()
    )
    identity = np.frombuffer(b"".join(digests), LANE_TYPE).reshape(len(paragraphs), -1)
    shingles = build_shingle_sets(paragraphs.cast(pa.string()), SHINGLE_WORDS)
    lanes = parent_indices(shingles.sizes) * SIMILARITY_LANES + (
        shingles.hashes % SIMILARITY_LANES
    ).astype(np.int64)
    counts = np.bincount(
        lanes, np.sign(shingles.hashes.view(np.int64)), len(identity) * SIMILARITY_LANES
    )
    similarity = counts.astype(np.int64).astype(LANE_TYPE).reshape(len(identity), -1)
    return np.hstack([identity, similarity])


def _fingerprint_multisets(multisets: Sequence[Mapping[bytes, int]]) -> np.ndarray:
    """Compute one fingerprint per multiset."""
    occurrences = defaultdict(list)
    for row, counts in enumerate(multisets):
        for paragraph, count in counts.items():
            occurrences[paragraph].append((row, count, paragraph))
    sums = np.zeros((len(multisets), LANES), LANE_TYPE)
    # Occurrences of a paragraph are contiguous, so they share a single hash computation.
    for batch in batched(
        (entry for group in occurrences.values() for entry in group),
        PARAGRAPH_BATCH_SIZE,
    ):
        rows, counts, paragraphs = zip(*sorted(batch), strict=True)
        paragraphs = pa.array(paragraphs).dictionary_encode()
        terms = _hash_paragraphs(paragraphs.dictionary)[paragraphs.indices]
        terms *= np.array(counts).astype(LANE_TYPE)[:, None]
        rows, starts = np.unique(rows, return_index=True)
        sums[rows] += np.add.reduceat(terms, starts, dtype=np.uint16)
    return sums


def _fingerprint_columns(*columns: pa.Array) -> list[np.ndarray]:
    """Compute one fingerprint matrix per text column."""
    return np.split(
        _fingerprint_multisets(_count_paragraphs(pa.concat_arrays(columns))),
        len(columns),
    )


def _compute_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    a, b = (
        matrix[:, IDENTITY_LANES:].astype(np.int16).astype(float)
        for matrix in (left, right)
    )
    cosine = np.vecdot(a, b) / np.sqrt(np.vecdot(a, a) * np.vecdot(b, b)).clip(min=1)
    return np.where((left == right).all(axis=1), 1.0, cosine.clip(0, 1))


def fingerprint(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and a binary ``fingerprint`` for every row, including duplicates."""
    return map_texts(
        docs,
        lambda texts: [rows_to_binary(*_fingerprint_columns(texts))],
        "fingerprint binary",
    )


def apply_edits(edits: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the updated ``fingerprint`` per edit, without reading the full text.

    Each edit has the previous ``fingerprint`` and the text columns ``inserted`` and ``deleted``,
    which hold whole paragraphs. A null fingerprint is treated as that of empty text.
    """

    def update_fingerprints(
        previous: pa.Array, inserted: pa.Array, deleted: pa.Array
    ) -> list[pa.Array]:
        added, removed = _fingerprint_columns(inserted, deleted)
        return [rows_to_binary(rows_from_binary(previous, LANE_TYPE) + added - removed)]

    previous = F.coalesce("fingerprint", F.lit(bytes(2 * LANES)))
    inputs = [previous, sanitise_text("inserted"), sanitise_text("deleted")]
    return map_slices(edits, inputs, update_fingerprints, "fingerprint binary")


def compare_fingerprints(
    docs: DataFrame,
    other_columns: Sequence[str],
    keep_columns: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Fingerprint each row's ``text`` and compare it with ``other_columns`` in a single pass.

    Returns ``keep_columns`` and ``fingerprint``, then ``<other>_fingerprint`` and ``near_<other>``.
    The latter is the similarity of the two fingerprints, from 0 to 1, and is 1 if they are equal.
    """

    def compare_texts(*texts: pa.Array) -> list:
        base, *versions = _fingerprint_columns(*texts)
        columns = [rows_to_binary(base)]
        for other in versions:
            columns += [rows_to_binary(other), _compute_similarity(base, other)]
        return columns

    extra_fields = (
        f"{name}_fingerprint binary, near_{name} double" for name in other_columns
    )
    inputs = [sanitise_text(name) for name in ["text", *other_columns]]
    return map_slices(
        docs,
        inputs,
        compare_texts,
        ", ".join(["fingerprint binary", *extra_fields]),
        keep_columns,
    )
