"""Document quality classifier using regularised quadratic discriminant analysis.

Each class is modelled as a Gaussian over the features from :func:`document_statistics`. Its
covariance is shrunk towards the pooled covariance, and then towards a spherical one (Friedman,
"Regularized Discriminant Analysis", 1989). High-quality text forms one tight cluster surrounded
by low-quality text, so a quadratic decision boundary can enclose it and a linear one cannot.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits, whitespace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from answerlake.llm.texts import (
    chunk_slices,
    list_array,
    map_batches,
    run_bounds,
    segment_sums,
    sorted_shingles,
    split_words,
    text_bytes,
)

FEATURE_NAMES = (
    "words",
    "mean_word_bytes",
    "capitals",
    "digits",
    "punctuation",
    "symbols",
    "line_breaks",
    "short_words",
    "top_word",
    "repeated_words",
    "repeated_trigrams",
)

# Byte categories. Non-ASCII bytes count as letters, and unlisted ASCII bytes as symbols.
_BYTE_KINDS = {
    "letters": ascii_lowercase.encode() + bytes(range(128, 256)),
    "capitals": ascii_uppercase.encode(),
    "digits": digits.encode(),
    "punctuation": b".,;:?'\"()-",
    "spaces": whitespace.encode(),
}
# Smoothing term added to the word count in ratios, to avoid extreme values for short texts.
_PRIOR_WORDS = 5


def document_statistics(text: Column) -> Column:
    """Compute the features in ``FEATURE_NAMES`` over the full text, as an array of doubles.

    Sizes are log-transformed and ratios square-root-transformed to make them closer to Gaussian.
    No feature depends on a language's vocabulary. Null or empty text yields all zeros.
    """

    @arrow_udf("array<double>")
    def compute_features(texts: pa.Array) -> pa.Array:
        chunks = [
            _extract_features(texts[rows]).ravel() for rows in chunk_slices(texts)
        ]
        offsets = len(FEATURE_NAMES) * np.arange(len(texts) + 1)
        return list_array(np.concatenate([np.empty(0), *chunks]), offsets)

    return compute_features(text)


@dataclass(frozen=True)
class Gaussian:
    """A class density. Stores the inverse Cholesky factor so scoring is one matrix product."""

    mean: np.ndarray
    whitener: np.ndarray

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray) -> "Gaussian":
        """Build a Gaussian from a mean and a positive definite covariance matrix."""
        return cls(mean, np.linalg.inv(np.linalg.cholesky(covariance)))

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log-density of each row, omitting the constant shared by all classes."""
        mahalanobis = np.square((features - self.mean) @ self.whitener.T).sum(axis=1)
        return np.log(np.diag(self.whitener)).sum() - mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    """The prior log-odds of label 1 and, if both labels were seen, the densities of 0 and 1."""

    prior_log_odds: float
    densities: tuple[Gaussian, ...]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each feature vector."""
        log_odds = np.full(len(features), self.prior_log_odds)
        if self.densities:
            negative, positive = self.densities
            log_odds += positive.log_density(features) - negative.log_density(features)
        return np.exp(-np.logaddexp(0, -log_odds))

    def score(self, text: Column) -> Column:
        """Return the probability that a text is high quality. Never null, even for null text."""

        @arrow_udf("double")
        def predict_proba(features: pa.Array) -> pa.Array:
            return pa.array(self.probabilities(_to_feature_matrix(features)))

        return predict_proba(document_statistics(text))


def fit_quality_model(
    examples: DataFrame,
    label: str = "quality",
    pooling: float = 0.5,
    shrinkage: float = 0.05,
) -> QualityModel:
    """Fit a model on the ``text`` of rows whose ``label`` is 0 or 1; other rows are ignored.

    Each task aggregates its rows into one moment matrix per class, and Spark sums the matrices,
    so the driver collects only a few hundred values regardless of input size. ``pooling`` weights
    the pooled covariance and ``shrinkage`` the spherical target; they keep the covariances
    invertible for constant features and very small classes. Rows are not deduplicated. With fewer
    than two classes, every text scores the smoothed proportion of label 1 (0.5 for empty input).
    """
    if not (0 <= pooling <= 1 and 0 <= shrinkage <= 1):
        raise ValueError("pooling and shrinkage must be between 0 and 1")
    moments = _class_moments(examples, label)
    counts = moments[:, 0, 0]
    prior_log_odds = float(np.log((counts[1] + 1) / (counts[0] + 1)))
    if not counts.all():
        return QualityModel(prior_log_odds, ())
    means, covariances = zip(*map(_mean_and_covariance, moments))
    pooled = np.average(covariances, axis=0, weights=counts)
    # The shrinkage target is spherical once each feature is standardised over all examples.
    variance = np.maximum(np.diag(_mean_and_covariance(moments.sum(axis=0))[1]), 1e-4)
    densities = []
    for mean, covariance in zip(means, covariances):
        blended = (1 - pooling) * covariance + pooling * pooled
        target = max(shrinkage * np.mean(np.diag(blended) / variance), 1e-6) * np.diag(
            variance
        )
        densities.append(Gaussian.of(mean, (1 - shrinkage) * blended + target))
    return QualityModel(prior_log_odds, tuple(densities))


def _class_moments(examples: DataFrame, label: str) -> np.ndarray:
    """Return the sum of the outer products of ``[1, *features]`` for each of labels 0 and 1."""
    shape = (2, len(FEATURE_NAMES) + 1, len(FEATURE_NAMES) + 1)

    def accumulate_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        sums = np.zeros(shape)
        for batch in batches:
            for rows in chunk_slices(batch["text"]):
                features = np.insert(
                    _extract_features(batch["text"][rows]), 0, 1.0, axis=1
                )
                for class_label in (0, 1):
                    class_features = features[
                        batch["label"][rows].to_numpy() == class_label
                    ]
                    sums[class_label] += class_features.T @ class_features
        yield [np.arange(sums.size), sums.ravel()]

    df = examples.select(col(label).cast("double").alias("label"), "text")
    partial_sums = map_batches(
        df.filter("label IN (0, 1)"), accumulate_moments, "cell LONG, value DOUBLE"
    )
    moments = np.zeros(shape)
    for flat_index, value in partial_sums.groupBy("cell").sum("value").collect():
        moments.flat[flat_index] = value
    return moments


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    scaled = moments / moments[0, 0]
    return scaled[0, 1:], scaled[1:, 1:] - np.outer(scaled[0, 1:], scaled[0, 1:])


def _to_feature_matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().reshape(-1, len(FEATURE_NAMES))


def _extract_features(texts: pa.Array) -> np.ndarray:
    data, offsets = text_bytes(texts)
    by_text = np.split(data, offsets[1:-1])
    histograms = np.array([np.bincount(text, minlength=256) for text in by_text])
    byte_counts = {
        kind: histograms[:, list(codes)].sum(axis=1)
        for kind, codes in _BYTE_KINDS.items()
    }
    byte_counts["symbols"] = np.diff(offsets) - sum(byte_counts.values())
    n_non_space = np.diff(offsets) - byte_counts["spaces"]

    words = split_words(texts)
    n_words = np.diff(words.bounds)
    is_short = np.fromiter(map(len, words.distinct), int) <= 3
    by_text = np.split(words.codes, words.bounds[1:-1])
    term_freqs = [np.diff(run_bounds(np.sort(codes))) for codes in by_text]
    # Count from the third occurrence: good text may repeat a phrase once, e.g. header and footer.
    n_repeats = [
        np.count_nonzero(grams[2:] == grams[:-2]) for grams in sorted_shingles(words, 3)
    ]
    word_level_counts = {
        "line_breaks": histograms[:, ord("\n")],
        "short_words": segment_sums(is_short[words.codes], words.bounds),
        "top_word": np.array([freqs.max(initial=1) - 1 for freqs in term_freqs]),
        "repeated_words": n_words - np.array([len(freqs) for freqs in term_freqs]),
        "repeated_trigrams": np.array(n_repeats),
    }
    features = {
        "words": np.log1p(n_words),
        "mean_word_bytes": np.log1p(n_non_space / np.maximum(n_words, 1)),
        **{
            kind: np.sqrt(n / (n_non_space + 5 * _PRIOR_WORDS))
            for kind, n in byte_counts.items()
        },
        **{
            name: np.sqrt(n / (n_words + _PRIOR_WORDS))
            for name, n in word_level_counts.items()
        },
    }
    return np.column_stack([features[name] for name in FEATURE_NAMES])
