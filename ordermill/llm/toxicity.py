"""Lexicon-based toxicity scoring with fuzzy matching and context weighting.

A hit is a word that matches a lexicon term exactly or within a small edit distance. Hits are
down-weighted inside quotes or near a reported-speech cue, and up-weighted near a second-person
cue. The score is based on the total, density and maximum window sum of the hit weights.
"""

import unicodedata
from collections.abc import Collection, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ordermill.llm.levenshtein import Trie
from ordermill.llm.ragged import (
    from_binary,
    lengths_to_offsets,
    parent_indices,
    to_binary,
)
from ordermill.llm.texts import Words, as_words, filter_texts, map_texts, split_words

THRESHOLD = 0.3

# Seed lexicon of common English insults. Training on labelled documents adds corpus-specific terms.
INSULTS = """
    asshole bastard bitch cretin dickhead dumbass halfwit idiot imbecile loser moron pathetic scum
    scumbag stupid worthless
""".split()

# Second-person and reported-speech cues in English, German, French and Spanish.
SECOND_PERSON_WORDS = (
    "you your yours yourself dich dir dein euch tu toi vous tú usted eres".split()
)
REPORTED_SPEECH_WORDS = """
    said says wrote writes called calling quote quoted quotes quoting reported word term
    sagte schrieb nannte wort dit écrit mot dijo escribió llamó palabra
""".split()

# Characters commonly substituted for letters to evade filters.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}

QUOTATION_MARK = "[\"'“”„‘’«»]"

# Window radius, in words, for context cues, quotation marks and bursts of hits.
CUE_WINDOW, QUOTE_WINDOW, BURST_WINDOW = 5, 25, 15

QUOTED_FACTOR = 0.15
REPORTED_FACTOR = 0.5
ADDRESSED_FACTOR = 1.5

MISSPELLING_DISCOUNT = 0.8

# The intercept, followed by the coefficients for total, density and maximum window sum.
DEFAULT_COEFFICIENTS = (-5.0, 2.0, 2.0, 1.0)


class Term(NamedTuple):
    """A lexicon entry. A match scores ``weight * trust ** edit_distance``."""

    text: str
    weight: float = 1.0
    trust: float = MISSPELLING_DISCOUNT


def normalise_tokens(words: pa.Array) -> Words:
    """Split each word into lowercase tokens and undo common obfuscations.

    Handles leetspeak, invisible characters, and full-width, styled or repeated letters.
    """
    words = pc.utf8_lower(_normalise_unicode(words))
    for leet_char, letter in LEET_SUBSTITUTIONS.items():
        words = pc.replace_substring(words, leet_char, letter)
    tokens = pc.split_pattern_regex(
        _collapse_repeated_letters(words), r"[^\pL\pM\pN*]+"
    )
    # Keep inner asterisks, which mask letters. Leading and trailing ones are only emphasis.
    return as_words(
        pa.ListArray.from_arrays(tokens.offsets, pc.ascii_trim(tokens.values, "*"))
    )


def _normalise_unicode(words: pa.Array) -> pa.Array:
    """Apply NFKC normalisation and strip invisible format characters.

    Uses ``unicodedata`` because Arrow's normalisation leaves accented letters decomposed.
    """
    needs_nfkc = pc.match_substring_regex(words, r"[^\x00-\xac\xae-\x{17f}]")
    normalised = [
        unicodedata.normalize("NFKC", word)
        for word in words.filter(needs_nfkc).to_pylist()
    ]
    cleaned = pc.replace_substring_regex(
        pa.array(normalised, words.type), r"\p{Cf}", ""
    )
    return pc.replace_with_mask(words, needs_nfkc, cleaned)


def _collapse_repeated_letters(words: pa.Array) -> pa.Array:
    """Truncate runs of the same letter (a-z) to two characters."""
    data, offsets = from_binary(words, "u1")
    is_repeat = np.append(
        (data == np.roll(data, 1)) & (data >= ord("a")) & (data <= ord("z")), False
    )
    is_repeat[offsets] = False
    keep_mask = ~(is_repeat & np.roll(is_repeat, 1))[:-1]
    return to_binary(data[keep_mask], lengths_to_offsets(keep_mask)[offsets]).cast(
        pa.string()
    )


class ToxicityModel:
    """A logistic model over lexicon matches. ``harmless`` is an allowlist of false positives."""

    def __init__(
        self,
        terms: Sequence[Term] = tuple(map(Term, INSULTS)),
        harmless: Collection[str] = (),
        coefficients: Sequence[float] = DEFAULT_COEFFICIENTS,
    ):
        self.terms = list(terms)
        self.harmless = sorted(harmless)
        self.coefficients = np.array(coefficients, float)
        self._trie = Trie([term.text for term in terms])
        # Unmatched words have term index -1, which selects the trailing zeros.
        self._weights, self._trusts = np.array(
            [*(term[1:] for term in terms), (0, 0)], float
        ).T

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        return logistic(self.features(texts) @ self.coefficients)

    def features(self, texts: pa.Array) -> np.ndarray:
        """Return an intercept and the log1p hit total, density and maximum window sum per text."""
        words = split_words(texts)
        tokens = normalise_tokens(words.distinct)
        term_ids, edit_distances = self._trie.nearest(tokens.distinct)
        scores = self._weights[term_ids] * self._trusts[term_ids] ** edit_distances
        scores[_is_in(tokens.distinct, self.harmless)] = 0
        scores = _max_by_group(
            scores[tokens.codes], parent_indices(tokens.counts), len(words.distinct)
        )

        hits = _Hits(words, np.flatnonzero((scores > 0)[words.codes]))
        weights = scores[words.codes[hits.places]] * _context_factors(
            hits, words, tokens
        )
        total = np.bincount(hits.texts, weights, len(texts))
        max_window_sum = _max_by_group(
            hits.sums_around(weights, BURST_WINDOW), hits.texts, len(texts)
        )
        density = 100 * total / (words.counts + 2 * BURST_WINDOW)
        return np.column_stack(
            [np.ones(len(texts)), *np.log1p([total, density, max_window_sum])]
        )


class _Hits:
    """Hit positions in a batch's flattened word array, with windows clipped to text boundaries."""

    def __init__(self, words: Words, places: np.ndarray):
        self.places, self._codes = places, words.codes
        self.texts = np.searchsorted(words.offsets, places, side="right") - 1
        self._first, self._last = (
            words.offsets[self.texts],
            words.offsets[self.texts + 1] - 1,
        )

    def window(self, radius: int) -> tuple[np.ndarray, np.ndarray]:
        return (self.places - radius).clip(self._first), (self.places + radius).clip(
            max=self._last
        )

    def marks(self, vocab_mask: np.ndarray) -> np.ndarray:
        """Return the positions of the selected words, with an out-of-range sentinel at each end."""
        return np.concatenate(
            [[-1], np.flatnonzero(vocab_mask[self._codes]), [len(self._codes)]]
        )

    def near(self, vocab_mask: np.ndarray, radius: int) -> np.ndarray:
        positions, (first, last) = self.marks(vocab_mask), self.window(radius)
        return positions[np.searchsorted(positions, first)] <= last

    def enclosed(
        self, is_opener: np.ndarray, is_closer: np.ndarray, radius: int
    ) -> np.ndarray:
        openers, closers, (first, last) = (
            self.marks(is_opener),
            self.marks(is_closer),
            self.window(radius),
        )
        open_pos = openers[np.searchsorted(openers, self.places, side="right") - 1]
        close_pos = closers[np.searchsorted(closers, open_pos)]
        return (first <= open_pos) & (self.places <= close_pos) & (close_pos <= last)

    def sums_around(self, weights: np.ndarray, radius: int) -> np.ndarray:
        first, last = self.window(radius)
        prefix_sums = np.cumulative_sum(weights, include_initial=True)
        return (
            prefix_sums[self.places.searchsorted(last + 1)]
            - prefix_sums[self.places.searchsorted(first)]
        )


def _context_factors(hits: _Hits, words: Words, tokens: Words) -> np.ndarray:
    def is_near(cues: Sequence[str]) -> np.ndarray:
        is_cue = _is_in(tokens.distinct, cues)[tokens.codes]
        has_cue = (
            np.bincount(parent_indices(tokens.counts), is_cue, len(words.distinct)) > 0
        )
        return hits.near(has_cue, CUE_WINDOW)

    opens_quote = np.asarray(
        pc.match_substring_regex(words.distinct, rf"^[(\[]?{QUOTATION_MARK}")
    )
    closes_quote = np.asarray(
        pc.match_substring_regex(words.distinct, rf"(.{QUOTATION_MARK}|»)\pP*$")
    )
    is_quoted = hits.enclosed(opens_quote, closes_quote, QUOTE_WINDOW)
    unquoted_factor = np.where(is_near(SECOND_PERSON_WORDS), ADDRESSED_FACTOR, 1)
    return np.where(is_quoted, QUOTED_FACTOR, unquoted_factor) * np.where(
        is_near(REPORTED_SPEECH_WORDS), REPORTED_FACTOR, 1
    )


def _is_in(tokens: pa.Array, values: Sequence[str]) -> np.ndarray:
    return np.asarray(pc.is_in(tokens, pa.array(values, pa.string())))


def _max_by_group(
    values: np.ndarray, group_ids: np.ndarray, num_groups: int
) -> np.ndarray:
    maxima = np.zeros(num_groups)
    np.maximum.at(maxima, group_ids, values)
    return maxima


def logistic(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and a ``score`` between 0 and 1 for every row, including duplicates.

    Null and empty texts get the same score as any text with no hits.
    """
    return map_texts(docs, lambda texts: [model.probabilities(texts)], "score double")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    return filter_texts(docs, lambda texts: model.probabilities(texts) < threshold)
