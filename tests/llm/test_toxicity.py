"""Tests for toxicity fuzzy matching, context handling and training. All abusive text is synthetic."""

from random import Random

import pyarrow as pa
import pytest

from ordermill.llm.levenshtein import Trie, allowed_edits
from ordermill.llm.toxicity import (
    THRESHOLD,
    Term,
    ToxicityModel,
    drop_toxic,
    score_toxicity,
)
from ordermill.llm.toxicity_training import fit_toxicity
from tests.llm.corpus import (
    make_documents,
    make_df,
    make_edge_case_documents,
    generate_prose,
    words,
)

LABELS_SCHEMA = "doc_id long, label int"
SYNTHETIC_INSULTS = ["blorgnak", "fnarzle", "grubwit", "zonkhead"]


def edit_distance(a: str, b: str) -> int:
    prev_row, row = [], list(range(len(b) + 1))
    for i, x in enumerate(a):
        prev_prev_row = prev_row
        prev_row = row
        row = [i + 1]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
            if i and j and (a[i - 1], x) == (y, b[j - 1]):
                row[-1] = min(row[-1], prev_prev_row[j - 1] + 1)
    return row[-1]


def test_trie_search_matches_brute_force_edit_distance():
    rng = Random(0)
    random_words = [
        "".join(rng.choices("abé", k=rng.randint(1, 12))) for _ in range(1500)
    ]
    terms = list(dict.fromkeys([*random_words[:60], "a" * 28]))
    queries = [*random_words, "", "z", *("a" * n for n in range(25, 40))]
    expected = []
    for word in queries:
        candidates = [
            (edit_distance(word, t), i) for i, t in enumerate(terms) if t[0] == word[:1]
        ]
        matches = [
            (edits, i)
            for edits, i in candidates
            if edits <= allowed_edits(len(terms[i]))
        ]
        expected.append(min(matches, default=(0, -1)))
    term_indices, edits = Trie(terms).nearest(pa.array(queries))
    assert list(zip(edits, term_indices, strict=True)) == expected
    assert {edits for edits, _ in expected} == {0, 1, 2}


@pytest.mark.parametrize(
    ("text", "toxic"),
    [
        ("You are an idiot.", True),
        ("you stupd idiiot", True),
        ("you idoit", True),
        ("you are so stuuuuupid", True),
        ("you s\u200bc\u00adu\u200dm", True),
        ("you ｉｄｉｏｔ", True),
        ("Sooooo, you looooove the idea.", False),
        ("What a 5TUP1D m0ron,you!", True),
        ("you *worthles* b*stard", True),
        ('He said "you are a stupid idiot" and was banned.', False),
        ("The word “moron” was once a medical term.", False),
        ('"Fine." You are a stupid idiot. "Bye."', True),
        ("You fell for a scam, and your idea sank.", False),
    ],
)
def test_detects_misspelled_terms_and_downweights_quotations(text, toxic):
    assert (ToxicityModel().probabilities(pa.array([text]))[0] >= THRESHOLD) == toxic


def test_accented_terms_match_in_nfc_and_nfd():
    scores = ToxicityModel([Term("zöt")]).probabilities(
        pa.array(["zöt", "ZO\u0308T", "zot"])
    )
    assert scores[0] == scores[1] >= THRESHOLD > scores[2]


def test_context_does_not_leak_across_documents():
    texts = ['he said "you', "idiot", 'moron" you']
    unbatched_scores = [
        ToxicityModel().probabilities(pa.array([text]))[0] for text in texts
    ]
    assert ToxicityModel().probabilities(pa.array(texts)) == pytest.approx(
        unbatched_scores
    )


def generate_toxic_text(rng: Random) -> str:
    tokens = words(rng, 80) + rng.choices(SYNTHETIC_INSULTS, k=3)
    return " ".join(rng.sample(tokens, len(tokens)))


def test_lexicon_training_is_robust_to_near_duplicates(spark):
    rng = Random(1)
    texts = [
        generate_toxic_text(rng) if i % 8 == 0 else f"{generate_prose(rng, 8)} lower"
        for i in range(400)
    ]
    duplicated_text = f"{generate_toxic_text(rng)} {' '.join(f'rare{letter}' for letter in 'bcdfghjklm')}"
    texts += [f"{duplicated_text} {'x' * i}" for i in range(30, 230)]
    labels = [(i, int(i % 8 == 0 or i >= 400)) for i in range(600)] + [
        (1, None),
        (None, 1),
        (0, 1),
    ]
    model = fit_toxicity(
        make_documents(spark, texts), make_df(spark, labels, LABELS_SCHEMA)
    )
    assert "lower" in model.harmless

    unseen_texts = [
        generate_toxic_text(rng) if i % 2 else generate_prose(rng, 8)
        for i in range(100)
    ]
    unseen_texts += [
        "you lower rareb rarec rared",
        "you blorgnack, you zonkhed",
        "you stupid idiot",
    ]
    non_toxic_rows = drop_toxic(make_documents(spark, unseen_texts), model).collect()
    assert [row.doc_id for row in non_toxic_rows] == list(range(0, 101, 2))


def test_detects_toxicity_at_end_of_long_text():
    text = "filler " * 100_000 + "you stupid worthless idiot"
    assert ToxicityModel().probabilities(pa.array([text]))[0] >= THRESHOLD


@pytest.mark.parametrize("labels", [[], [(0, 1), (1, 0), (6, 0), (90, 0)]])
def test_handles_edge_case_and_empty_input(spark, labels):
    docs_df = make_edge_case_documents(spark)
    model = fit_toxicity(docs_df, make_df(spark, labels, LABELS_SCHEMA))
    assert len({row.score for row in score_toxicity(docs_df, model).collect()}) == 1
    assert drop_toxic(docs_df, model).collect() == docs_df.collect()
    assert drop_toxic(make_documents(spark, []), model).collect() == []
