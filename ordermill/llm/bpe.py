"""Byte-pair encoding and decoding with a vocabulary in the ``tokenizers`` JSON format.

Merges are vectorised: the distinct words in a batch of texts are processed iteratively in one flat
array. Token ids are stored as binary values of little-endian unsigned 32-bit integers, which data
loaders can memory-map directly and Spark can slice, measure and hash without unpacking.
"""

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ordermill.llm.ragged import (
    from_binary,
    lengths_to_offsets,
    concat_ranges,
    to_binary,
)
from ordermill.llm.texts import Words, map_slices, map_texts, split_words

ID_TYPE = "<u4"
ID_BYTES = 4

DEFAULT_VOCABULARY = "word_bpe_49k.json"

# Sentinels greater than any merge rank, for a pair with no merge and for a word's last symbol.
NO_MERGE = 1 << 30
WORD_END = NO_MERGE + 1

# Normalisers and split pattern used by vocabularies that lowercase text and drop whitespace.
WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def build_byte_alphabet() -> list[str]:
    """Map each byte to its vocabulary character: itself if visible, else the next from U+0100."""
    fallback_codepoints = iter(range(256, 512))
    visible = (chr(byte).isprintable() and byte != ord(" ") for byte in range(256))
    return [
        chr(byte if is_visible else next(fallback_codepoints))
        for byte, is_visible in enumerate(visible)
    ]


class MergeTable:
    """Lookup table of ranked BPE merges, with token pairs packed into sorted integer keys."""

    def __init__(self, vocabulary: dict[str, int], pairs: list[list[str]]):
        merges = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        left, right, self._merged = np.array(merges, np.int32).T
        creation_ranks = np.full(len(vocabulary), -1)
        ranks = np.arange(len(merges))
        np.maximum.at(creation_ranks, self._merged, ranks)
        if (np.maximum(creation_ranks[left], creation_ranks[right]) > ranks).any():
            raise ValueError("a merge uses a token that a later merge makes")
        keys = self._keys_of(left, right)
        self._ranks = np.argsort(keys).astype(np.int32)
        self._keys = keys[self._ranks]

    @staticmethod
    def _keys_of(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) << 32 | right

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = self._keys_of(left, right)
        indices = np.searchsorted(self._keys[:-1], keys)
        return np.where(self._keys[indices] == keys, self._ranks[indices], NO_MERGE)

    def apply(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges to words given as flat symbols and lengths, returning token ids and offsets.

        Each iteration merges all occurrences of each word's lowest-ranked pair. Finished words are
        removed from the working arrays, and only pairs adjacent to a merge are looked up again.
        """
        offsets = lengths_to_offsets(lengths)
        tokens, symbols, original_idx = (
            symbols.copy(),
            symbols.copy(),
            np.arange(len(symbols)),
        )
        ranks = self._ranks_of(symbols, np.roll(symbols, -1))
        ranks[offsets[1:] - 1] = WORD_END
        while len(lengths):
            starts = lengths_to_offsets(lengths)[:-1]
            min_ranks = np.minimum.reduceat(ranks, starts)
            is_active = min_ranks < NO_MERGE
            target_ranks = np.repeat(np.where(is_active, min_ranks, -1), lengths)
            merge_idx = _drop_overlaps(np.flatnonzero(ranks == target_ranks))
            tokens[original_idx[merge_idx]] = symbols[merge_idx] = self._merged[
                ranks[merge_idx]
            ]
            tokens[original_idx[merge_idx + 1]] = -1
            ranks[merge_idx] = ranks[merge_idx + 1]
            for stale_idx in (merge_idx - 1, merge_idx):
                ranks[stale_idx[ranks[stale_idx] != WORD_END]] = -1
            keep_mask = target_ranks >= 0
            keep_mask[merge_idx + 1] = False
            lengths = np.add.reduceat(keep_mask, starts, dtype=np.int64)[is_active]
            keep_idx = np.flatnonzero(keep_mask)
            symbols = symbols[keep_idx]
            ranks = ranks[keep_idx]
            original_idx = original_idx[keep_idx]
            stale_idx = np.flatnonzero(ranks < 0)
            ranks[stale_idx] = self._ranks_of(
                symbols[stale_idx], symbols[stale_idx + 1]
            )
        return tokens[tokens >= 0], lengths_to_offsets(tokens >= 0)[offsets]


def _drop_overlaps(positions: np.ndarray) -> np.ndarray:
    """Keep every other position in each consecutive run, such as the overlapping pairs in "aaaa"."""
    is_run_start = np.diff(positions, prepend=-2) > 1
    if is_run_start.all():
        return positions
    run_start = np.maximum.accumulate(np.where(is_run_start, positions, 0))
    return positions[(positions - run_start) % 2 == 0]


class PreTokenizer:
    """Normalises texts and splits them into pieces (pre-tokens) that are merged independently.

    Character classes and normalisation forms depend on the Unicode version, so this delegates to
    the vocabulary's own normaliser and pre-tokenizer. If the vocabulary drops whitespace, words in
    Latin script, which all versions treat the same, take a batched fast path instead.
    """

    def __init__(self, spec: dict):
        tokenizer = Tokenizer.from_str(json.dumps(spec))
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._bytes = {
            ord(char): byte for byte, char in enumerate(build_byte_alphabet())
        }
        special_tokens = sorted(
            (token["content"] for token in spec["added_tokens"]), key=len, reverse=True
        )
        escaped = [regex.escape(token) for token in special_tokens]
        self._special = regex.compile(f"({'|'.join(escaped) or '(?!)'})")
        self._unusual = "|".join([r"[^\x00-\x{17f}]", *escaped])
        first_step = spec["pre_tokenizer"].get("pretokenizers", [{}])[0]
        normalizers = (spec["normalizer"] or {}).get("normalizers")
        pattern = (
            first_step.get("pattern", {}).get("Regex")
            if first_step.get("invert")
            else None
        )
        self._by_words = (normalizers, pattern) == (WORD_NORMALIZERS, WORD_PATTERN)

    def chunks(self, texts: pa.Array) -> Words:
        """Split texts into chunks (words or whole texts) such that no piece spans two chunks."""
        if self._by_words:
            return split_words(texts)
        return Words(texts, np.arange(len(texts)), np.arange(len(texts) + 1))

    def pieces(self, chunks: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return all pieces as bytes, with each chunk's start and end offsets into that array."""
        use_fallback = np.asarray(pc.match_substring_regex(chunks, self._unusual)) | (
            not self._by_words
        )
        lines = "\n".join([*chunks.filter(~use_fallback).to_numpy(False), ""]).lower()
        matches = pa.array(regex.findall(f"\n|{WORD_PATTERN}", lines), pa.string())
        is_newline = np.asarray(pc.equal(matches, "\n"))
        fallback_pieces = [
            self._pieces_of(chunk) for chunk in chunks.filter(use_fallback).to_pylist()
        ]
        fallback_pieces = pa.array(fallback_pieces, pa.list_(pa.binary()))
        counts = np.diff(np.flatnonzero(is_newline), prepend=-1) - 1
        offsets = lengths_to_offsets(
            np.concatenate([counts, fallback_pieces.value_lengths()])
        )
        chunk_idx = (
            np.where(
                use_fallback,
                len(counts) + np.cumsum(use_fallback),
                np.cumsum(~use_fallback),
            )
            - 1
        )
        pieces = pa.concat_arrays(
            [matches.filter(~is_newline).cast(pa.binary()), fallback_pieces.flatten()]
        )
        return pieces, offsets[chunk_idx], offsets[chunk_idx + 1]

    def _pieces_of(self, chunk: str) -> list[bytes]:
        pieces = []
        for i, part in enumerate(self._special.split(chunk)):
            if i % 2:
                pieces.append(part.encode())
                continue
            part = self._normalizer.normalize_str(part) if self._normalizer else part
            pieces += (
                self.bytes_of(p) for p, _ in self._pre_tokenizer.pre_tokenize_str(part)
            )
        return pieces

    def bytes_of(self, token: str) -> bytes:
        return token.translate(self._bytes).encode("latin-1")


class Codec:
    """Byte-level BPE encoder and decoder, matching ``tokenizers`` without added special tokens.

    Special token strings in a text are encoded as those tokens. Nothing is truncated or padded.
    """

    def __init__(self, spec: dict):
        model = spec["model"]
        unsupported = [
            "dropout",
            "continuing_subword_prefix",
            "byte_fallback",
            "ignore_merges",
        ]
        if model["type"] != "BPE" or any(model.get(option) for option in unsupported):
            raise ValueError(f"expected a BPE model without {', '.join(unsupported)}")
        if spec["decoder"] and spec["decoder"]["type"] != "ByteLevel":
            raise ValueError("expected a byte-level decoder, or none")
        vocabulary = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._splitter = PreTokenizer(spec)
        self._merges = MergeTable(vocabulary, pairs)
        self._joinable = np.zeros((256, 256), bool)
        for left, right in pairs:
            self._joinable[tuple(self._splitter.bytes_of(left[-1] + right[0]))] = True
        self._inner_ids = np.array(
            [vocabulary[char] for char in build_byte_alphabet()], np.int32
        )
        self._last_ids = np.array(
            [vocabulary[char + suffix] for char in build_byte_alphabet()], np.int32
        )
        self._specials = {
            token["content"].encode(): token["id"] for token in spec["added_tokens"]
        }
        to_bytes = self._splitter.bytes_of if spec["decoder"] else str.encode
        tokens = {token_id: to_bytes(token) for token, token_id in vocabulary.items()}
        tokens |= {token_id: token for token, token_id in self._specials.items()}
        self._tokens = pa.array(
            [tokens[token_id] for token_id in range(len(tokens))], pa.binary()
        )
        self._separator = b"" if spec["decoder"] else b" "

    @classmethod
    def load(cls, path: str | None = None) -> "Codec":
        """Read a vocabulary file, by default ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``."""
        path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
        return cls(json.loads(path.read_text(encoding="utf-8")))

    def encode(self, texts: pa.Array) -> pa.Array:
        chunks = self._splitter.chunks(texts)
        pieces, starts, ends = self._splitter.pieces(chunks.distinct)
        pieces = pieces.dictionary_encode()
        ids, offsets = self._encode_pieces(pieces.dictionary)
        codes = pieces.indices.to_numpy()
        lengths = np.diff(offsets)[codes]
        ids = ids[concat_ranges(offsets[codes], lengths)]
        offsets = lengths_to_offsets(lengths)
        lengths = (offsets[ends] - offsets[starts])[chunks.codes]
        ids = ids[concat_ranges(offsets[starts][chunks.codes], lengths)]
        return to_binary(
            ids.astype(ID_TYPE), lengths_to_offsets(lengths)[chunks.offsets]
        )

    def _encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode pieces, splitting at unmergeable byte pairs so long ones need fewer iterations."""
        data, byte_offsets = from_binary(pieces, "u1")
        symbols = self._inner_ids[data]
        last_idx = byte_offsets[1:] - 1
        symbols[last_idx] = self._last_ids[data[last_idx]]
        is_split = np.append(~self._joinable[np.roll(data, 1), data], True)
        is_split[byte_offsets] = True
        matches = (
            (pieces.index(token).as_py(), token_id)
            for token, token_id in self._specials.items()
        )
        special_ids = {idx: token_id for idx, token_id in matches if idx >= 0}
        for idx, token_id in special_ids.items():
            (
                symbols[byte_offsets[idx]],
                is_split[byte_offsets[idx] + 1 : byte_offsets[idx + 1]],
            ) = (token_id, False)
        splits = np.flatnonzero(is_split)
        lengths = np.diff(splits)
        first_segments = np.searchsorted(splits, byte_offsets)
        lengths[first_segments[list(special_ids)]] = 1
        ids, offsets = self._merges.apply(
            symbols[concat_ranges(splits[:-1], lengths)], lengths
        )
        return ids, offsets[first_segments]

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode ids to text, skipping unknown ids. Without a decoder, join tokens with spaces."""
        ids, offsets = from_binary(packed_ids, ID_TYPE)
        unknown_idx = np.flatnonzero(ids >= len(self._tokens))
        offsets = pa.array(offsets - np.searchsorted(unknown_idx, offsets), pa.int32())
        tokens = pa.ListArray.from_arrays(
            offsets, self._tokens.take(np.delete(ids, unknown_idx))
        )
        joined = pc.binary_join(tokens, self._separator).to_pylist()
        return pa.array(
            (text_bytes.decode(errors="replace") for text_bytes in joined), pa.string()
        )


def encode(docs: DataFrame, codec: Codec) -> DataFrame:
    """Return ``doc_id`` and packed ``ids`` per row, keeping duplicates. Null text yields no ids."""
    return map_texts(docs, lambda texts: [codec.encode(texts)], "ids binary")


def decode(df: DataFrame, codec: Codec, key: str = "doc_id") -> DataFrame:
    """Return ``key`` and ``text`` decoded from packed ``ids`` per row. Null ids yield empty text."""
    return map_slices(
        df, [F.col("ids")], lambda ids: [codec.decode(ids)], "text string", [key]
    )


def round_trip(docs: DataFrame, codec: Codec) -> DataFrame:
    """Like ``encode``, but add ``decoded`` text in the same pass to show what a model will see."""

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        ids = codec.encode(texts)
        return [ids, codec.decode(ids)]

    return map_texts(docs, encode_and_decode, "ids binary, decoded string")
