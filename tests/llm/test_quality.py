"""Tests for the quality classifier against a reference discriminant and on unseen documents."""

from random import Random

import numpy as np
import pytest

from ordermill.llm import quality
from ordermill.llm.quality import (
    compute_document_statistics,
    fit_quality,
    filter_by_quality,
    score_quality,
)
from tests.llm.corpus import (
    make_documents,
    make_df,
    make_edge_case_documents,
    generate_prose,
    words,
)

LABELS_SCHEMA = "doc_id long, label int"


def generate_texts(seed: int, count: int) -> list[str]:
    """Generate texts where every third is low quality: a menu, all caps, or one repeated word."""
    rng = Random(seed)
    junk_generators = [
        " | ".join,
        lambda w: "!! ".join(w).upper(),
        lambda w: f"{w[0]} " * len(w),
    ]
    return [
        (
            generate_prose(rng, rng.randint(2, 30))
            if i % 3
            else rng.choice(junk_generators)(words(rng, rng.randint(20, 200)))
        )
        for i in range(count)
    ]


@pytest.fixture(scope="module")
def examples(spark):
    labels = [(i, int(i % 3 > 0)) for i in range(150)] + [
        (1, 1),
        (2, None),
        (4, 7),
        (None, 0),
    ]
    docs_df = make_documents(spark, generate_texts(0, 150))
    return compute_document_statistics(docs_df.union(docs_df.limit(9))), make_df(
        spark, labels, LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(examples):
    return fit_quality(*examples)


def test_classifies_unseen_documents(spark, model):
    filtered_df = filter_by_quality(
        make_documents(spark, generate_texts(1, 300)), model
    )
    assert [row.doc_id for row in filtered_df.collect()] == [
        i for i in range(300) if i % 3
    ]


def test_fully_pooled_covariance_matches_linear_discriminant(examples):
    features = np.array(
        [quality.compute_text_statistics(text) for text in generate_texts(0, 150)]
    )
    poor = features[::3]
    good = np.delete(features, slice(None, None, 3), axis=0)
    pooled_cov = (np.cov(poor.T, bias=True) + 2 * np.cov(good.T, bias=True)) / 3
    pooled_cov += quality.MIN_STDDEV**2 * np.eye(len(pooled_cov))
    weights = np.linalg.solve(pooled_cov, good.mean(0) - poor.mean(0))
    expected = (features - (good.mean(0) + poor.mean(0)) / 2) @ weights + np.log(
        101 / 51
    )
    model = fit_quality(*examples, shrinkages=[(1, 0)])
    log_odds = model.good.log_density(features) - model.poor.log_density(features)
    assert log_odds == pytest.approx(expected)


def test_handles_edge_case_and_empty_input(spark, model):
    docs_df = make_edge_case_documents(spark)
    scores = score_quality(compute_document_statistics(docs_df), model).collect()
    assert [row.doc_id for row in scores] == [row.doc_id for row in docs_df.collect()]
    assert [row.score for row in scores[:3]] == [0, 0, 0]
    assert all(0 <= row.score <= 1 for row in scores)
    assert filter_by_quality(docs_df, model, threshold=0).collect() == docs_df.collect()
    assert filter_by_quality(make_documents(spark, []), model).collect() == []


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(0, 1), (1, 1)], 0.75)])
def test_scores_fall_back_to_prior_when_a_class_is_missing(spark, labels, score):
    stats_df = compute_document_statistics(make_documents(spark, generate_texts(2, 3)))
    scores_df = score_quality(
        stats_df, fit_quality(stats_df, make_df(spark, labels, LABELS_SCHEMA))
    )
    assert [row.score for row in scores_df.collect()] == pytest.approx([score] * 3)
