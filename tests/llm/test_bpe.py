"""Test BPE encoding and decoding against the ``tokenizers`` library."""

import json
import string
import sys
from functools import cache
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ordermill.llm import bpe
from tests.llm.corpus import (
    make_documents,
    make_df,
    make_edge_case_documents,
    vocabulary_path,
)

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"

EDGE_CASE_TEXTS = [
    *("", " ", "a" * 1001, "ab" * 500, "!" * 77, "It's   THEY'LL 'd ''s 12,345.6"),
    *("ΟΔΟΣ İı ẞ", "é ́x", "a\x1cb\x85c\xa0d e​f\x00g", "👩‍👩‍👧 漢字かな"),
    *("a<|endoftext|>b <|startoftext|>", "<|ENDOFTEXT|> <|endoftext|"),
]


@cache
def both(name: str) -> tuple[bpe.Codec, Tokenizer]:
    return bpe.Codec.load(vocabulary_path(name)), Tokenizer.from_file(
        vocabulary_path(name)
    )


def unpack_ids(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


def assert_matches_reference_tokenizer(name: str, texts: list[str]) -> None:
    codec, reference = both(name)
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    packed = codec.encode(pa.array(texts))
    assert [unpack_ids(ids) for ids in packed.to_pylist()] == expected
    decoded = [reference.decode(ids, skip_special_tokens=False) for ids in expected]
    assert codec.decode(packed).to_pylist() == decoded


@pytest.mark.parametrize("name", [WORDS, BYTES])
def test_edge_cases_match_reference_batched_and_individually(name):
    for texts in [EDGE_CASE_TEXTS, *([text] for text in EDGE_CASE_TEXTS)]:
        assert_matches_reference_tokenizer(name, texts)


def test_latin_and_sampled_unicode_match_reference():
    code_points = [
        *range(0x250),
        *range(0x250, 0xD800, 17),
        *range(0xE000, sys.maxunicode, 211),
    ]
    assert_matches_reference_tokenizer(
        WORDS, [f"A{chr(cp)}b {chr(cp) * 2}'s" for cp in code_points]
    )


@pytest.mark.parametrize("letters", [string.ascii_lowercase, "acgt", "日本語のかな"])
def test_very_long_word_matches_reference(letters):
    assert_matches_reference_tokenizer(
        WORDS, ["".join(Random(0).choices(letters, k=100_000))]
    )


@settings(max_examples=100, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("aAeinst' \n.1é") | st.text(), min_size=1, max_size=5))
def test_arbitrary_texts_match_reference(texts):
    assert_matches_reference_tokenizer(WORDS, texts)


def test_byte_vocabulary_round_trip_is_lossless(spark):
    codec = both(BYTES)[0]
    docs_df = make_edge_case_documents(spark)
    decoded = bpe.decode(bpe.encode(docs_df, codec), codec).collect()
    assert list(map(tuple, decoded)) == [
        (row.doc_id, row.text or "") for row in docs_df.collect()
    ]


def test_round_trip_handles_edge_cases_and_empty_input(spark):
    (codec, reference), docs_df = both(WORDS), make_edge_case_documents(spark)
    for row, actual in zip(
        docs_df.collect(), bpe.round_trip(docs_df, codec).collect(), strict=True
    ):
        ids = reference.encode(row.text or "", add_special_tokens=False).ids
        assert (actual.doc_id, unpack_ids(actual.ids)) == (row.doc_id, ids)
        assert actual.decoded == reference.decode(ids, skip_special_tokens=False)
    assert bpe.round_trip(make_documents(spark, []), codec).collect() == []


def test_decode_skips_null_and_unknown_ids(spark):
    ids = np.array([320, 4_000_000, 321], "<u4").tobytes()
    df = make_df(spark, [(1, None), (2, ids)], "doc_id long, ids binary")
    assert dict(bpe.decode(df, both(WORDS)[0]).collect()) == {1: "", 2: "a</w> b</w>"}


def test_rejects_unsupported_vocabulary():
    spec = json.loads(Path(vocabulary_path()).read_text(encoding="utf-8"))
    spec["model"]["merges"].reverse()
    with pytest.raises(ValueError, match="later merge"):
        bpe.Codec(spec)
