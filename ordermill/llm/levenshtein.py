"""Fuzzy-match words against a lexicon by edit distance.

Each word's Levenshtein automaton is intersected with a trie of the terms until no states remain
active. States are bitmasks: bit ``i`` of row ``d`` is set if the current trie prefix is within
``d`` edits of the word's first ``i`` letters (Wu and Manber). Traversal is vectorised across words.

An edit is an insertion, a deletion, a substitution or a transposition of adjacent letters.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ordermill.llm.ragged import lengths_to_offsets, concat_ranges

MAX_EDITS = 2
MAX_TERM_LETTERS = 28

WORD_BATCH_SIZE = 4096


def allowed_edits(term_length: np.ndarray | int) -> np.ndarray:
    """Return the maximum edit distance: 0 below five letters, 1 from five and 2 from nine."""
    return np.searchsorted([5, 9], term_length, side="right")


class Trie:
    """A trie of terms, stored in breadth-first order so that sibling nodes are contiguous."""

    def __init__(self, terms: Sequence[str]):
        if not all(0 < len(term) <= MAX_TERM_LETTERS for term in terms):
            raise ValueError(f"a term must have 1 to {MAX_TERM_LETTERS} letters")
        length_masks: dict[str, int] = {"": 0}
        for term in terms:
            edits = int(allowed_edits(len(term)))
            term_mask = sum(
                1 << n for n in range(len(term) - edits, len(term) + edits + 1)
            )
            for end in range(1, len(term) + 1):
                length_masks[term[:end]] = length_masks.get(term[:end], 0) | term_mask
        prefixes = sorted(length_masks, key=lambda prefix: (len(prefix), prefix))
        nodes = {prefix: node for node, prefix in enumerate(prefixes)}
        parents = np.array([nodes[prefix[:-1]] for prefix in prefixes[1:]], np.int64)
        self._child_counts = np.bincount(parents, minlength=len(prefixes))
        self._first_child = 1 + lengths_to_offsets(self._child_counts)
        self._letter = np.array(
            [0, *(ord(prefix[-1]) for prefix in prefixes[1:])], np.uint32
        )
        self._initials = pa.array(prefixes[1 : self._first_child[1]], pa.string())
        self._lengths_in_reach = np.array(
            [length_masks[prefix] for prefix in prefixes], np.uint32
        )
        self._term = np.full(len(prefixes), -1)
        self._term[[nodes[term] for term in terms]] = np.arange(len(terms))

    def nearest(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each word's nearest term and the edit distance to it.

        The index is -1 if no term is within its allowed distance. The first letter must match
        exactly, and ties go to the term listed first.
        """
        term_ids = np.full(len(words), -1)
        edits = np.zeros(len(words), np.int64)
        initials = pc.index_in(pc.utf8_slice_codeunits(words, 0, 1), self._initials)
        nodes = initials.fill_null(-1).to_numpy() + 1
        end_bits = np.uint32(1) << pc.utf8_length(words).to_numpy().clip(max=31).astype(
            np.uint32
        )
        candidates = np.flatnonzero(self._lengths_in_reach[nodes] & end_bits)
        for start in range(0, len(candidates), WORD_BATCH_SIZE):
            batch = candidates[start : start + WORD_BATCH_SIZE]
            batch_words = words.take(batch).to_numpy(False).astype("U32")
            letters = batch_words.view(np.uint32).reshape(len(batch), -1).T.copy()
            matches = self._intersect(letters, end_bits[batch], nodes[batch])
            matches = matches[:, np.lexsort(matches[::-1])]
            word_idx, distance, term_idx = matches[
                :, np.unique(matches[0], return_index=True)[1]
            ]
            term_ids[batch[word_idx]], edits[batch[word_idx]] = term_idx, distance
        return term_ids, edits

    def _intersect(
        self, letters: np.ndarray, end_bits: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        """Find all matches in the subtree of each word's first letter.

        The result has one column per match and three rows: word index, distance and term index.
        """
        words, results = np.arange(len(nodes)), []
        initial_states = np.array(
            [(4 << edits) - 2 for edits in range(MAX_EDITS + 1)], np.uint32
        )
        states = initial_states[:, None] & (2 * end_bits - 1)
        # States reached if the next letter completes a transposition with the previous one.
        swap_states, depth = np.zeros_like(states[:-1]), 1
        while len(words):
            edits = (states & end_bits[words] == 0).sum(axis=0)
            accepted = (self._term[nodes] >= 0) & (edits <= allowed_edits(depth))
            results.append(
                [words[accepted], edits[accepted], self._term[nodes[accepted]]]
            )

            counts = self._child_counts[nodes]
            parents = np.repeat(np.arange(len(nodes)), counts)
            nodes = concat_ranges(self._first_child[nodes], counts)
            feasible = np.flatnonzero(
                self._lengths_in_reach[nodes] & end_bits[words[parents]]
            )
            parents = parents[feasible]
            nodes = nodes[feasible]
            words = words[parents]
            prev_states = states[:, parents]
            letter = self._letter[nodes]
            match_masks = np.zeros(len(words), np.uint32)
            for position in range(max(depth - MAX_EDITS, 1), depth + MAX_EDITS + 1):
                match_masks |= (letters[position][words] == letter) * np.uint32(
                    2 << position
                )
            states = prev_states << 1 & match_masks
            states[1:] |= swap_states[:, parents] & match_masks << 1
            for row in range(1, MAX_EDITS + 1):
                states[row] |= (
                    prev_states[row - 1] | (prev_states[row - 1] | states[row - 1]) << 1
                )
            states &= 2 * end_bits[words] - 1
            active = np.flatnonzero(states[-1])
            swap_states = prev_states[:-1, active] << 2 & match_masks[active]
            words = words[active]
            nodes = nodes[active]
            states = states[:, active]
            depth = depth + 1
        return np.hstack(results)
