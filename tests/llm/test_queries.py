"""Integration tests for the jobs and the corpus pipeline on the sample tables."""

import hashlib
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from ordermill.llm import queries
from ordermill.llm.__main__ import main
from tests.llm.corpus import (
    make_documents,
    make_edge_case_documents,
    sample_folder,
    vocabulary_path,
)
from tests.llm.test_near_duplicates import brute_force_groups


def collect_texts_by_id(docs_df) -> dict[int, str]:
    return dict(docs_df.select("doc_id", "text").collect())


def reference_token_ids(texts: dict[int, str]) -> dict[int, list[int]]:
    tokenizer = Tokenizer.from_file(vocabulary_path())
    return {
        i: tokenizer.encode(text, add_special_tokens=False).ids
        for i, text in texts.items()
    }


@pytest.fixture(scope="module")
def sample(spark):
    return queries.read_table(spark, sample_folder("sf0.01"), "documents")


def collect_held_out_predictions(spark, job) -> list:
    folder = sample_folder("sf0.1")
    labels_df = queries.read_table(spark, folder, "labels")
    return job(spark, folder).filter("held_out").join(labels_df, "doc_id").collect()


def test_quality_classifier_is_accurate_on_held_out_documents(spark):
    predictions = collect_held_out_predictions(spark, queries.quality_scores)
    counts = Counter((row.quality, row.predicted) for row in predictions)
    assert counts[0, 0] > 100 * counts[0, 1] and counts[1, 1] > 100 * counts[1, 0]


def test_toxicity_classifier_is_accurate_on_held_out_documents(spark):
    predictions = collect_held_out_predictions(spark, queries.toxicity_scores)
    counts = Counter((row.toxic, row.predicted) for row in predictions)
    assert counts[0, 0] > 100 * counts[0, 1] and counts[1, 1] > 10 * counts[1, 0]
    # Allow false negatives only for low-quality text, which can be labelled toxic without abusive words.
    assert not [
        row for row in predictions if row.toxic and row.quality and not row.predicted
    ]


def test_token_digests_match_reference_tokenizer(spark, sample):
    actual = queries.token_digests(spark, sample_folder("sf0.01")).collect()
    assert {row.doc_id: (row.n_tokens, row.ids_sha256) for row in actual} == {
        i: (len(ids), hashlib.sha256(np.array(ids, "<u4")).hexdigest())
        for i, ids in reference_token_ids(collect_texts_by_id(sample)).items()
    }


def test_cli_writes_sequences_containing_all_tokens(spark, sample, tmp_path):
    path_args = [
        "--source",
        sample_folder("sf0.01"),
        "--output",
        f"{tmp_path}/sequences",
    ]
    main(["training_sequences", *path_args, "--vocabulary", vocabulary_path()])
    written = b"".join(row.ids for row in spark.read.parquet(path_args[-1]).collect())
    expected = [
        token
        for ids in reference_token_ids(collect_texts_by_id(sample)).values()
        for token in [*ids, 0]
    ]
    assert Counter(np.frombuffer(written, "<u4").tolist()) == Counter(expected)


def test_near_duplicate_groups_match_brute_force(spark, sample):
    actual = queries.near_duplicate_groups(spark, sample_folder("sf0.01")).collect()
    assert {row.doc_id: row[1:] for row in actual} == brute_force_groups(
        collect_texts_by_id(sample), 3, 85
    )


def test_each_stage_consumes_previous_stage_output(spark, sample, monkeypatch):
    inputs = {}

    def capture_input(name, stage):
        def wrapper(spark, docs_df, folder):
            assert docs_df.columns == sample.columns
            inputs[name] = collect_texts_by_id(docs_df)
            return stage(spark, docs_df, folder)

        return name, wrapper

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [capture_input(*s) for s in corpus_pipeline.STAGES]
    )
    pieces = corpus_pipeline.run(spark, sample_folder("sf0.01")).collect()

    labels = queries.read_table(spark, sample_folder("sf0.01"), "labels").collect()
    filtered = inputs["near_duplicates"]
    misclassified = [
        row for row in labels if (row.quality > row.toxic) != (row.doc_id in filtered)
    ]
    assert len(misclassified) < 0.02 * len(labels)
    groups = brute_force_groups(filtered, 5, 80)
    assert (
        set(inputs["pii"])
        == set(inputs["packing"])
        == {i for i in groups if groups[i][2]}
    )
    assert "example.com" in "".join(inputs["pii"].values())
    assert "example.com" not in "".join(inputs["packing"].values())
    assert {(row.doc_id, row.start): row.ids_crc32 for row in pieces} == {
        (i, start): zlib.crc32(np.array([*ids, 0][start : start + 2048], "<u4"))
        for i, ids in reference_token_ids(inputs["packing"]).items()
        for start in range(0, len(ids) + 1, 2048)
    }


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_and_empty_input(spark, name, stage):
    docs_df = make_edge_case_documents(spark)
    folder = sample_folder("sf0.001")
    result_df = stage(spark, docs_df, folder)
    input_ids, output_ids = (
        {row.doc_id for row in df.collect()} for df in (docs_df, result_df)
    )
    assert (
        output_ids <= input_ids - {0, 1, 2}
        if name == "quality"
        else output_ids == input_ids
    )
    assert name == "packing" or result_df.columns == docs_df.columns
    assert stage(spark, make_documents(spark, []), folder).collect() == []
