"""A quality classifier: regularised quadratic discriminant analysis of document statistics.

Each class is modelled as a Gaussian. Its covariance is shrunk towards the pooled covariance and
then towards a multiple of the identity (Friedman, "Regularized discriminant analysis"). Fitting
needs only per-class sums and cross products, so it covers all labelled rows in one pass. A second
pass over their statistics selects the shrinkage parameters with the lowest training error.
"""

import math
import operator
import string
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.ragged import rows_from_binary, rows_to_binary
from ordermill.llm.texts import filter_texts, map_slices, map_texts
from ordermill.operators.joins import broadcast_if_small
from ordermill.storage.scratch import materialize

THRESHOLD = 0.5

# Grid of (pooled covariance, identity) shrinkage weights. The first candidate wins ties.
SHRINKAGES = tuple(product((0.9, 0.7, 0.5, 0.3, 0.1), (0.1, 0.01)))

# Weight of the pooled covariance prior, in pseudo-observations. Stabilises small classes.
PRIOR_ROWS = 5

# Noise floor for each statistic, applied even if it has zero variance in the training data.
MIN_STDDEV = 0.02

_PROSE_MARKS = ".,;:?!'\"()-"
_SYMBOLS = "".join(char for char in string.punctuation if char not in _PROSE_MARKS)
_CHARACTER_CLASSES = [
    list(chars.encode())
    for chars in (string.ascii_uppercase, string.digits, _PROSE_MARKS, _SYMBOLS)
]


def compute_text_statistics(text: str) -> list[float]:
    """Return variance-stabilised features: log sizes and arcsine-square-root ratios."""
    words = text.lower().split()
    counts = Counter(words)
    n_words = max(len(words), 1)
    lines = [line for line in text.splitlines() if line.strip()]
    histogram = np.bincount(np.frombuffer(text.encode(), np.uint8), minlength=256)
    sizes = [len(words), len(text) / n_words, len(words) / max(len(lines), 1)]
    ratios = [
        *(
            histogram[char_class].sum() / max(len(text), 1)
            for char_class in _CHARACTER_CLASSES
        ),
        (len(words) - len(counts)) / n_words,
        (max(counts.values(), default=1) - 1) / n_words,
        sum(map(operator.eq, words, words[1:])) / n_words,
        sum(
            count for word, count in counts.items() if len(word) <= 3 and word.isalpha()
        )
        / n_words,
        sum(len(line) * (count - 1) for line, count in Counter(lines).items())
        / max(len(text), 1),
    ]
    return [*map(math.log1p, sizes), *(math.asin(math.sqrt(ratio)) for ratio in ratios)]


def _compute_batch_statistics(texts: pa.Array) -> np.ndarray:
    return np.array(
        [compute_text_statistics(text) for text in texts.to_pylist()], "<f8"
    )


@dataclass(frozen=True)
class Gaussian:
    """A class-conditional Gaussian that caches the inverse Cholesky factor of its covariance."""

    mean: np.ndarray
    whitening: np.ndarray
    log_weight: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray, prior: float) -> "Gaussian":
        factor = np.linalg.cholesky(covariance)
        return cls(
            mean,
            np.linalg.inv(factor),
            math.log(prior) - np.log(factor.diagonal()).sum(),
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        whitened = (features - self.mean) @ self.whitening.T
        return self.log_weight - np.vecdot(whitened, whitened) / 2


@dataclass(frozen=True)
class QualityModel:
    poor: Gaussian
    good: Gaussian

    def probabilities(self, statistics: np.ndarray) -> np.ndarray:
        """Return each document's probability of being high quality, or 0 if it has no words."""
        log_odds = self.good.log_density(statistics) - self.poor.log_density(statistics)
        return np.where(statistics[:, 0] > 0, np.exp(-np.logaddexp(0, -log_odds)), 0.0)


def compute_document_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and packed ``statistics`` for each row, including duplicates.

    Null text is treated as empty.
    """
    return map_texts(
        docs,
        lambda texts: [rows_to_binary(_compute_batch_statistics(texts))],
        "statistics binary",
    )


def filter_labelled(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Filter to labelled rows, for callers that only need statistics for those rows."""
    return df.join(broadcast_if_small(labels.select("doc_id")), "doc_id", "left_semi")


def fit_quality(
    statistics: DataFrame, labels: DataFrame, shrinkages: Sequence[tuple] = SHRINKAGES
) -> QualityModel:
    """Fit a model to the ``compute_document_statistics`` rows labelled 0 or 1 in ``labels``.

    Rows are deduplicated by ``doc_id``, keeping the lowest ``label``. Texts with no words are
    ignored. If either class has no examples, the model predicts the smoothed positive rate.
    """
    valid_labels = labels.filter("label in (0, 1)").select("doc_id", "label")
    min_exprs = (F.min(name).alias(name) for name in ("statistics", "label"))
    examples = materialize(
        statistics.join(valid_labels, "doc_id").groupBy("doc_id").agg(*min_exprs)
    )

    def compute_cross_products(
        features: np.ndarray, labels: np.ndarray
    ) -> list[np.ndarray]:
        class_matrices = (
            np.insert(features[labels == label], 0, 1, axis=1) for label in (0, 1)
        )
        return [matrix.T @ matrix for matrix in class_matrices]

    def count_errors(features: np.ndarray, labels: np.ndarray) -> list[int]:
        return [
            np.sum((model.probabilities(features) >= THRESHOLD) != labels)
            for model in models
        ]

    moments = _sum_over_examples(examples, compute_cross_products)
    models = [
        _fit_with_shrinkage(moments, pooled_weight, identity_weight)
        for pooled_weight, identity_weight in shrinkages
    ]
    return models[_sum_over_examples(examples, count_errors).argmin()]


def _fit_with_shrinkage(
    moments: np.ndarray, pooled_weight: float, identity_weight: float
) -> QualityModel:
    """Fit a model from per-class cross products of the features with a leading column of ones."""
    counts = moments[:, 0, 0]
    sums = moments[:, 0, 1:]
    products = moments[:, 1:, 1:]
    priors = (counts + 1) / (counts.sum() + 2)
    identity = np.eye(sums.shape[1])
    if not counts.all():
        return QualityModel(
            *(Gaussian.of(identity[0], identity, prior) for prior in priors)
        )
    means = sums / counts[:, None]
    scatters = products - sums[:, :, None] * means[:, None, :]
    pooled_cov = scatters.sum(axis=0) / counts.sum() + MIN_STDDEV**2 * identity
    gaussians = []
    for count, mean, scatter, prior in zip(
        counts, means, scatters, priors, strict=True
    ):
        class_cov = (scatter + PRIOR_ROWS * pooled_cov) / (count + PRIOR_ROWS)
        shrunk_cov = (1 - pooled_weight) * class_cov + pooled_weight * pooled_cov
        # Scale the identity target by each feature's pooled variance.
        target = (
            np.mean(shrunk_cov.diagonal() / pooled_cov.diagonal())
            * identity
            * pooled_cov
        )
        gaussians.append(
            Gaussian.of(
                mean,
                (1 - identity_weight) * shrunk_cov + identity_weight * target,
                prior,
            )
        )
    return QualityModel(*gaussians)


def _sum_over_examples(
    examples: DataFrame, aggregate_batch: Callable[[np.ndarray, np.ndarray], list]
) -> np.ndarray:
    """Sum ``aggregate_batch(features, labels)`` over all batches, skipping texts with no words."""
    total = np.array(
        aggregate_batch(np.zeros((0, len(compute_text_statistics("")))), np.zeros(0)),
        float,
    )

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = rows_from_binary(batch["statistics"], "<f8")
            has_words = features[:, 0] > 0
            sums = np.ravel(
                aggregate_batch(
                    features[has_words], batch["label"].to_numpy()[has_words]
                )
            )
            yield pa.record_batch(
                [np.arange(len(sums)), sums.astype(float)], ["cell", "amount"]
            )

    partial_sums_df = examples.mapInArrow(
        compute_partial_sums, "cell long, amount double"
    )
    for index, value in partial_sums_df.groupBy("cell").sum("amount").collect():
        total.flat[index] = value
    return total


def score_quality(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and a ``score`` in [0, 1] for each ``compute_document_statistics`` row."""

    def score_batch(packed: pa.Array) -> list[np.ndarray]:
        return [model.probabilities(rows_from_binary(packed, "<f8"))]

    return map_slices(statistics, [F.col("statistics")], score_batch, "score double")


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return rows scoring at least ``threshold``, unchanged. Texts with no words score 0."""
    return filter_texts(
        docs,
        lambda texts: model.probabilities(_compute_batch_statistics(texts))
        >= threshold,
    )
