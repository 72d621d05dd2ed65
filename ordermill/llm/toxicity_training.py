"""Fit a toxicity model's lexicon, misspelling discounts and coefficients to labelled documents."""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.llm.hyperminhash import (
    compute_band_keys,
    build_shingle_sets,
    compute_sketches,
)
from ordermill.llm.levenshtein import MAX_TERM_LETTERS, Trie
from ordermill.llm.ragged import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    rows_to_binary,
)
from ordermill.llm.texts import map_slices, map_texts, split_words
from ordermill.llm.toxicity import (
    DEFAULT_COEFFICIENTS,
    INSULTS,
    MISSPELLING_DISCOUNT,
    Term,
    ToxicityModel,
    logistic,
    normalise_tokens,
)
from ordermill.operators.joins import broadcast_if_small
from ordermill.storage.scratch import materialize

MAX_EXAMPLES = 50_000
MAX_TERMS = 5_000

# Priors: the probability that a word is abusive, and the probability that a document containing
# an abusive word is toxic.
ABUSIVE_SHARE, ABUSIVE_PRECISION = 0.002, 0.95

MIN_PRECISION = 0.8

# Take only the top-ranked words of each toxic document, to exclude words that merely co-occur.
TERMS_PER_EXAMPLE = 3

# With these LSH bands, examples that share at least half of their shingles usually collide.
COPY_BANDS, COPY_BAND_WIDTH = 16, 4

# Prior weight of the default misspelling discount, in observations.
PSEUDOCOUNT = 0.5

NEWTON_STEPS = 50


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    seeds: Sequence[str] = INSULTS,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Fit a model on up to ``max_examples`` documents with a ``label`` of 0 or 1, sampled by hash.

    The lexicon contains ``seeds`` and up to ``max_terms`` learnt terms. Duplicate ids and
    near-duplicate texts count once. If either class is missing, the model uses only the seeds.
    """
    examples = _sample_examples(docs, labels, max_examples)
    total_count, toxic_count = examples.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()
    if not 0 < toxic_count < total_count:
        return ToxicityModel([Term(seed) for seed in seeds])
    doc_freqs = materialize(
        _explode_distinct_words(examples)
        .groupBy("word")
        .agg(
            F.expr("count_if(label = 1) as toxic"),
            F.expr("count_if(label = 0) as clean"),
        )
    )
    weights = dict.fromkeys(seeds, 1.0)
    for row in doc_freqs.filter(F.col("word").isin(list(seeds))).collect():
        weights[row.word] = (row.toxic + 1) / (row.toxic + row.clean + 1)
    weights = (
        _learn_term_weights(examples, doc_freqs, toxic_count / total_count, max_terms)
        | weights
    )
    terms, allowlist = _classify_misspellings(doc_freqs, weights, max_terms)
    return ToxicityModel(
        terms, allowlist, _calibrate(examples, ToxicityModel(terms, allowlist))
    )


def _sample_examples(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    valid_labels = (
        labels.filter("label in (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    sampled_labels = materialize(
        valid_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    )
    examples = docs.select("doc_id", "text").join(
        broadcast_if_small(sampled_labels, limit), "doc_id"
    )
    return _deduplicate_examples(materialize(examples.dropDuplicates(["doc_id"])))


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Keep examples that have the lowest ``doc_id`` for their label in all of their LSH buckets.

    Otherwise, a large cluster of near-duplicates would make all of its words look predictive.
    """

    def compute_buckets(texts: pa.Array) -> list[pa.Array]:
        keys = compute_band_keys(
            compute_sketches(build_shingle_sets(texts, width=3)), COPY_BAND_WIDTH
        )
        return [pa.array(list(keys[:, :COPY_BANDS]))]

    first_per_bucket = (
        map_texts(examples, compute_buckets, "buckets array<long>", ["doc_id", "label"])
        .withColumn("bucket", F.explode("buckets"))
        .groupBy("bucket", "label")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    canonical_ids = (
        first_per_bucket.groupBy("doc_id")
        .count()
        .filter(F.col("count") == COPY_BANDS)
        .select("doc_id")
    )
    return examples.join(broadcast_if_small(materialize(canonical_ids)), "doc_id")


def _explode_distinct_words(examples: DataFrame) -> DataFrame:
    """Return one row per distinct normalised token in each example."""

    def extract_distinct_tokens(texts: pa.Array) -> list[pa.Array]:
        words = split_words(texts)
        tokens = normalise_tokens(words.distinct)
        counts = tokens.counts[words.codes]
        codes = tokens.codes[concat_ranges(tokens.offsets[words.codes], counts)]
        doc_token_keys = np.sort(
            np.repeat(parent_indices(words.counts), counts) << 32 | codes
        )
        doc_token_keys = doc_token_keys[np.diff(doc_token_keys, prepend=-1) > 0]
        offsets = pa.array(
            lengths_to_offsets(np.bincount(doc_token_keys >> 32, minlength=len(texts))),
            pa.int32(),
        )
        return [
            pa.ListArray.from_arrays(
                offsets, tokens.distinct.take(doc_token_keys & 0xFFFFFFFF)
            )
        ]

    tokenised = map_texts(
        examples, extract_distinct_tokens, "words array<string>", ["doc_id", "label"]
    )
    return tokenised.selectExpr("doc_id", "label", "explode(words) as word")


def _learn_term_weights(
    examples: DataFrame, doc_freqs: DataFrame, toxic_share: float, limit: int
) -> dict[str, float]:
    """Select terms from toxic documents, weighted by precision times posterior P(abusive)."""
    log_odds = (
        math.log(ABUSIVE_SHARE)
        + F.col("toxic") * math.log(ABUSIVE_PRECISION / toxic_share)
        + F.col("clean") * math.log((1 - ABUSIVE_PRECISION) / (1 - toxic_share))
    )
    precision = F.expr("toxic / (toxic + clean)")
    weight = precision / (1 + F.exp(-log_odds))
    candidates = (
        doc_freqs.filter(f"toxic > 1 and length(word) <= {MAX_TERM_LETTERS}")
        .filter(precision >= MIN_PRECISION)
        .select("word", log_odds.alias("odds"), weight.alias("weight"))
    )
    sort_order = F.desc("odds"), "word"
    doc_window = Window.partitionBy("doc_id").orderBy(*sort_order)
    top_terms = (
        _explode_distinct_words(examples.filter("label = 1"))
        .join(broadcast_if_small(candidates), "word")
        .withColumn("place", F.row_number().over(doc_window))
        .filter(F.col("place") <= TERMS_PER_EXAMPLE)
        .select(candidates.columns)
        .distinct()
    )
    return {row.word: row.weight for row in top_terms.orderBy(*sort_order).take(limit)}


def _classify_misspellings(
    doc_freqs: DataFrame, weights: dict[str, float], limit: int
) -> tuple[list[Term], list[str]]:
    """Return the terms with fitted misspelling discounts, and an allowlist of false positives.

    Fuzzy matches that recur in clean documents are allowlisted. Those seen only once are a proxy
    for unseen variants: the more of them are clean, the lower the term's fuzzy matches score.
    """
    find_nearest = Trie(list(weights)).nearest
    matched = map_slices(
        doc_freqs,
        [F.col("word")],
        find_nearest,
        "term long, edits long",
        doc_freqs.columns,
    )
    fuzzy_matches = materialize(matched.filter("edits > 0"))
    false_positives = (
        fuzzy_matches.filter("clean > toxic + 1")
        .orderBy(F.desc("clean"), "word")
        .take(limit)
    )
    singleton_counts = (
        fuzzy_matches.filter("toxic + clean = 1")
        .groupBy("term")
        .sum("toxic", "clean")
        .collect()
    )
    clean_rates = {
        term_id: clean / (toxic + clean + PSEUDOCOUNT)
        for term_id, toxic, clean in singleton_counts
    }
    terms = [
        Term(text, weight, MISSPELLING_DISCOUNT * (1 - clean_rates.get(term_id, 0)))
        for term_id, (text, weight) in enumerate(weights.items())
    ]
    return terms, [row.word for row in false_positives]


def _calibrate(examples: DataFrame, model: ToxicityModel) -> np.ndarray:
    """Fit a logistic regression with a unit Gaussian prior centred on the default coefficients."""

    def extract_features(texts: pa.Array) -> list[pa.Array]:
        return [rows_to_binary(model.features(texts))]

    features_df = map_texts(examples, extract_features, "features binary", ["label"])
    labels, packed_features = zip(*sorted(features_df.collect()), strict=True)
    features = np.frombuffer(b"".join(packed_features)).reshape(len(labels), -1)
    coefficients = prior = np.array(DEFAULT_COEFFICIENTS)
    for _ in range(NEWTON_STEPS):
        probs = logistic(features @ coefficients)
        gradient = features.T @ (probs - labels) + coefficients - prior
        hessian = features.T * (probs * (1 - probs)) @ features + np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        coefficients = coefficients - step / max(1, np.abs(step).max())
    return coefficients
