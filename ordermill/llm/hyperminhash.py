"""Word shingles and their HyperMinHash sketches (Yu and Weber, "MinHash in LogLog space").

The high bits of a shingle's hash select a bucket. Each bucket's minimum hash is stored in a 16-bit
register in floating-point form: the number of leading zeros and a ten-bit mantissa.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from ordermill.llm.ragged import lengths_to_offsets, parent_indices
from ordermill.llm.texts import split_words

BUCKET_BITS = 8
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10

# Hash bits used after the bucket prefix, limited to what a double represents exactly.
VALUE_BITS = 53

# Maximum probability that a pair exactly at the similarity threshold shares no LSH band.
MAX_FALSE_NEGATIVE_RATE = 5e-5


class ShingleSets(NamedTuple):
    """Sets of 64-bit shingle hashes, each in ascending order."""

    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


# Column b is the pseudorandom order in which bucket b probes all buckets during densification.
_PROBE_HASHES = _mix64(np.arange(1, BUCKETS**2 + 1, dtype=np.uint64)).reshape(
    BUCKETS, BUCKETS
)
_PROBE_ORDER = np.argsort(_PROBE_HASHES, axis=0).astype(np.uint8)


def build_shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Hash the distinct ``width``-word shingles of each text, after ASCII lowercasing.

    A text with fewer than ``width`` words yields one shingle, and a text with no words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    vocabulary = words.distinct.cast(pa.binary()).to_numpy(False)
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
        words.codes
    ]
    words_left = np.repeat(words.offsets[1:], words.counts) - np.arange(
        len(word_hashes)
    )
    hashes = word_hashes
    for step in range(1, width):
        hashes = np.where(
            words_left > step, _mix64(hashes) + np.roll(word_hashes, -step), hashes
        )
    hashes, sets = _mix64(hashes), []
    for start, count in zip(
        words.offsets[:-1].tolist(), words.counts.tolist(), strict=True
    ):
        shingles = np.sort(
            hashes[start : start + max(count - width + 1, min(count, 1))]
        )
        sets.append(
            np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])
        )
    return ShingleSets(np.concatenate(sets), lengths_to_offsets([len(s) for s in sets]))


def compute_sketches(sets: ShingleSets) -> np.ndarray:
    """Return one row of registers per set. An empty bucket has a register of 0."""
    slots = parent_indices(sets.sizes) * BUCKETS + (
        sets.hashes >> 64 - BUCKET_BITS
    ).astype(np.int64)
    min_indices = np.flatnonzero(np.diff(slots, prepend=-1))
    values = sets.hashes[min_indices] << BUCKET_BITS >> 64 - VALUE_BITS | 1
    fraction, exponent = np.frexp(values.astype(float))
    mantissa = np.ldexp(fraction - 0.5, MANTISSA_BITS + 1).astype(np.int32)
    registers = np.zeros((len(sets.sizes), BUCKETS), "<u2")
    registers.flat[slots[min_indices]] = (
        VALUE_BITS - exponent + 1
    ) << MANTISSA_BITS | mantissa
    return registers


def choose_band_width(threshold: float) -> int:
    """Return the widest band that meets ``MAX_FALSE_NEGATIVE_RATE`` at the similarity threshold."""
    widths = range(1, BUCKETS + 1)
    valid = (
        w
        for w in widths
        if (1 - threshold**w) ** (BUCKETS // w) <= MAX_FALSE_NEGATIVE_RATE
    )
    return max(valid, default=1)


def compute_band_keys(registers: np.ndarray, width: int) -> np.ndarray:
    """Hash each band of ``width`` registers, seeded by band index to keep the bands distinct."""
    n_bands = BUCKETS // width
    bands = _densify(registers)[:, : n_bands * width].reshape(-1, n_bands, width)
    keys = np.arange(n_bands, dtype=np.uint64) << 32
    for position in range(width):
        keys = _mix64(keys ^ bands[:, :, position])
    return keys.astype("<i8")


def _densify(registers: np.ndarray) -> np.ndarray:
    """Fill each empty bucket from the first non-empty bucket in its probe order (Shrivastava).

    Otherwise all short texts would collide on their empty bands.
    """
    tagged = registers.astype(np.uint64) << BUCKET_BITS | np.arange(
        BUCKETS, dtype=np.uint64
    )
    rows, empty = np.nonzero((registers == 0) & registers.any(axis=1, keepdims=True))
    for probes in _PROBE_ORDER:
        if not len(rows):
            break
        found = registers[rows, probes[empty]] > 0
        tagged[rows[found], empty[found]] = tagged[rows[found], probes[empty[found]]]
        rows, empty = rows[~found], empty[~found]
    return tagged


def expected_collisions(size: int, other_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between disjoint sets of the given sizes.

    A bucket's minimum hash is approximately exponentially distributed. Two minima collide if they
    fall in the same mantissa step, and the step size halves with each leading zero.
    """
    rate = size / BUCKETS
    other_rates = other_sizes / BUCKETS
    lower_bounds = np.ldexp(1.0, -np.arange(1, VALUE_BITS + 1))
    p_both_above = np.exp(-np.outer(rate + other_rates, lower_bounds))
    mean_step = (p_both_above - p_both_above**2) @ np.ldexp(
        lower_bounds, -MANTISSA_BITS
    )
    return BUCKETS * rate * other_rates / (rate + other_rates) * mean_step


def estimate_jaccard(
    registers: np.ndarray,
    size: int,
    other_registers: np.ndarray,
    other_sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return one set's estimated Jaccard similarity to others, and each estimate's bucket count."""
    n_matching = np.count_nonzero(
        (other_registers == registers) & (registers > 0), axis=1
    )
    n_occupied = np.count_nonzero(other_registers | registers, axis=1)
    return (
        n_matching - expected_collisions(size, other_sizes)
    ) / n_occupied, n_occupied
