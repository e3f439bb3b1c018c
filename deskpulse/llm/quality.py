"""Document quality classifier: a linear SVM on binary n-gram features scaled by naive Bayes log-count ratios (NBSVM).

Based on Wang and Manning, "Baselines and bigrams" (2012), with the solver from Hsieh et al., "A dual coordinate
descent method for large-scale linear SVM" (2008). Features are word n-grams and word shape n-grams. A shape encodes
a word's character classes and whether it repeats the previous word, which generalizes to unseen words.
"""

import string
from collections.abc import Iterable
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, size, xxhash64

from deskpulse.llm.arrays import (
    changes,
    iter_chunks,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
    lengths_to_row_indices,
    mix_hashes,
)
from deskpulse.llm.runtime import limit_arrow_batch_size, scratch
from deskpulse.llm.words import split_on_whitespace, hash_ngrams

FEATURE_BITS = 20

_FEATURES = 1 << FEATURE_BITS

# Shape features use the lowest indices. A text has few of them, so upweight them to keep word features from dominating.
_SHAPES, _SHAPE_EMPHASIS = 1 << 17, 4

_CHUNK_BYTES = 1 << 20
_CHUNK_ROWS = 1 << (32 - FEATURE_BITS)

# Each punctuation mark has its own character class. All unlisted bytes share one default class.
_CHAR_CLASSES = [string.ascii_uppercase, string.digits, *string.punctuation]
_CHAR_CLASS_BITS = np.array(
    [
        next((4 << i for i, chars in enumerate(_CHAR_CLASSES) if chr(byte) in chars), 2)
        for byte in range(256)
    ],
    np.uint64,
)


class QualityModel(NamedTuple):
    """Per-feature log-count ratios and weights. The weights and bias are calibrated to produce log odds."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def margins(self, features: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return the linear score of each text's ratio-scaled, L2-normalized feature vector."""
        row_indices = lengths_to_row_indices(counts)
        ratios = self.ratios.take(features)
        norms = np.sqrt(np.bincount(row_indices, ratios * ratios, len(counts)))
        return (
            np.bincount(row_indices, ratios * self.weights.take(features), len(counts))
            / norms.clip(1e-12)
            + self.bias
        )


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct feature indices and feature count, for up to `_CHUNK_ROWS` texts.

    One feature encodes the text's word count as a log-scale bucket.
    """
    words = split_on_whitespace(texts)
    hashes = words.hashes()
    data, offsets = flatten_bytes(words.distinct)
    shapes = np.bitwise_or.reduceat(_CHAR_CLASS_BITS[data], offsets[:-1])[words.codes]
    word_counts = np.diff(words.offsets)
    is_run_start = changes(words.codes) | changes(lengths_to_row_indices(word_counts))
    shapes = mix_hashes(shapes | ~is_run_start)

    row_prefixes = np.arange(len(texts), dtype=np.uint32) << FEATURE_BITS
    key_arrays = [row_prefixes + np.frexp(word_counts)[1].astype(np.uint32)]
    for tokens, ngram_sizes, low, high in (
        (shapes, (1, 2, 4), 0, _SHAPES),
        (hashes, (1, 2), _SHAPES, _FEATURES),
    ):
        for n in ngram_sizes:
            ngrams, counts = hash_ngrams(tokens, words.offsets, n)
            key_arrays.append(
                np.repeat(row_prefixes + low, counts)
                + ngrams.astype(np.uint32) % (high - low)
            )
    keys = np.concatenate(key_arrays)
    keys = np.sort(keys[changes(keys)])
    keys = keys[changes(keys)]
    return (keys % _FEATURES).view(np.int32), np.diff(
        np.searchsorted(keys, row_prefixes), append=len(keys)
    )


def _split_into_chunks(texts: pa.Array) -> list[pa.Array]:
    sizes = np.diff(flatten_bytes(texts)[1]) + _CHUNK_BYTES // _CHUNK_ROWS
    return [texts[chunk] for chunk in iter_chunks(sizes, _CHUNK_BYTES)] or [texts]


def compute_log_count_ratios(
    texts: Iterable[np.ndarray], labels: np.ndarray, smoothing: float = 1.0
) -> np.ndarray:
    """Compute each feature's positive-to-negative log-count ratio, given each text's distinct features and label.

    Unseen features get a ratio of 0.
    """
    pos, neg = np.full((2, _FEATURES), smoothing, np.float64)
    for features, label in zip(texts, labels, strict=True):
        (pos if label else neg)[features] += 1
    return np.where(
        pos + neg > 2 * smoothing, np.log(pos / pos.sum() / (neg / neg.sum())), 0
    ).astype(np.float32)


def fit_linear_svm(
    examples: list[tuple[np.ndarray, np.ndarray]],
    signs: np.ndarray,
    num_features: int,
    cost: float,
    tolerance: float = 0.05,
) -> tuple[np.ndarray, float]:
    """Minimize `||w||^2 / 2 + cost * hinge loss` by dual coordinate descent. The bias is the weight of a constant 1.

    Each example is a sparse vector of distinct feature indices and their values. The solver stops when no projected
    gradient exceeds `tolerance`. Examples held at a bound leave the active set until the rest converge (shrinking).
    """
    weights = np.zeros(num_features)
    bias = 0.0
    alphas = [0.0] * len(examples)
    hessian_diag = [float(values @ values) + 1 for _, values in examples]
    rng = np.random.default_rng(0)
    all_indices = list(range(len(examples)))
    active = all_indices
    while True:
        max_violation, next_active = 0.0, []
        for i in rng.permutation(active).tolist():
            (features, values), sign, alpha = examples[i], signs[i], alphas[i]
            gradient = sign * (weights.take(features) @ values + bias) - 1
            if (alpha == 0 and gradient >= 0) or (alpha == cost and gradient <= 0):
                continue
            alphas[i] = min(max(alpha - gradient / hessian_diag[i], 0.0), cost)
            step = sign * (alphas[i] - alpha)
            weights[features] += step * values
            bias = bias + step
            max_violation = max(max_violation, abs(gradient))
            next_active.append(i)
        if max_violation <= tolerance and active is all_indices:
            return weights, float(bias)
        active = next_active if max_violation > tolerance else all_indices


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the slope and intercept that map margins to log odds, using Newton's method.

    The fit is regularized toward (2, 0), which matters when there are few examples.
    """
    design = np.column_stack([margins, np.ones(len(margins))])
    prior = np.array([2.0, 0.0])
    coefficients = np.zeros(2)
    for _ in range(50):
        probabilities = _sigmoid(design @ coefficients)
        hessian = design.T * (probabilities * (1 - probabilities)) @ design + np.eye(2)
        coefficients += np.linalg.solve(
            hessian, design.T @ (labels - probabilities) + prior - coefficients
        )
    return coefficients


def _fit(texts: list[np.ndarray], labels: np.ndarray, cost: float) -> QualityModel:
    """Fit the log-count ratios and the SVM on 80% of the examples, and calibrate on the remaining 20%.

    Texts are processed one at a time to avoid copying the sample's features.
    """
    is_train = np.arange(len(labels)) % 5 != 4
    train_features = list(compress(texts, is_train))
    ratios = compute_log_count_ratios(train_features, labels[is_train])
    ratios[:_SHAPES] *= _SHAPE_EMPHASIS
    offsets = lengths_to_offsets(list(map(len, train_features)))
    examples = list(
        zip(
            train_features,
            np.split(np.empty(offsets[-1], np.float32), offsets[1:]),
            strict=False,
        )
    )
    for features, values in examples:
        values[:] = ratios[features]
        values /= max(np.linalg.norm(values), 1e-12)
    weights, bias = fit_linear_svm(
        examples, np.where(labels[is_train], 1.0, -1.0), _FEATURES, cost
    )

    svm = QualityModel(ratios, weights, bias)
    margins = np.array(
        [
            svm.margins(features, np.array([len(features)]))[0]
            for features in compress(texts, ~is_train)
        ]
    )
    slope, intercept = _fit_platt_scaling(margins, labels[~is_train])
    return QualityModel(
        ratios, (slope * weights).astype(np.float32), float(slope * bias + intercept)
    )


def train(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 10_000,
    max_entries: int = 12_000_000,
    cost: float = 1.0,
) -> QualityModel:
    """Train a model on documents (`doc_id`, `text`) whose `label_col` in `labels` is 0 or 1, using only text features.

    Training uses a sample taken in id hash order: at most `max_examples` whole documents with at most `max_entries`
    features in total. Rows with a null id or no valid label are ignored. Duplicate ids count once, with their minimum
    label and maximum text. With no training examples, every text scores 0.5.
    """
    spark = documents.sparkSession
    limit_arrow_batch_size(spark)

    @arrow_udf("array<int>")
    def ngram_features(texts: pa.Array) -> pa.Array:
        extracted = map(_extract_features, _split_into_chunks(texts))
        return pa.concat_arrays(
            [
                to_list_array(features, lengths_to_offsets(counts))
                for features, counts in extracted
            ]
        )

    labeled = (
        labels.filter(col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg((F.min(label_col) == 1).alias("label"))
    )
    labeled = labeled.join(
        documents.select("doc_id"), "doc_id", "left_semi"
    ).withColumn("draw", xxhash64("doc_id"))
    sampled_labels = labeled.orderBy("draw", "doc_id").limit(max_examples)
    texts = documents.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    texts = texts.groupBy("draw", "doc_id", "label").agg(F.max("text").alias("text"))

    with scratch(spark) as materialize:
        sample = materialize(
            texts.withColumn("features", ngram_features("text")).drop("text")
        )
        cumulative_entries = F.sum("size").over(Window.orderBy("draw"))
        sizes = sample.select("draw", size("features").alias("size")).withColumn(
            "entries", cumulative_entries
        )
        hash_cutoff = (
            sizes.filter(col("entries") <= max_entries).agg(F.max("draw")).first()[0]
        )
        table = sample.filter(col("draw") <= lit(hash_cutoff)).toArrow()

    order = np.argsort(table["draw"].to_pylist(), kind="stable")
    features = [row.values.to_numpy() for row in table["features"]]
    return _fit(
        [features[i] for i in order],
        np.array(table["label"].to_pylist(), bool)[order],
        cost,
    )


def score(
    documents: DataFrame, model: QualityModel, output_col: str = "score"
) -> DataFrame:
    """Add or replace `output_col` with the probability that the label is 1, predicted from the full `text`.

    Each row is scored independently and without a shuffle, regardless of its other columns. Null text is scored as an
    empty string. Empty input returns an empty DataFrame.
    """
    limit_arrow_batch_size(documents.sparkSession)

    @arrow_udf("double")
    def quality_score(texts: pa.Array) -> pa.Array:
        return pa.array(
            _sigmoid(
                np.concatenate(
                    [
                        model.margins(*_extract_features(chunk))
                        for chunk in _split_into_chunks(texts)
                    ]
                )
            )
        )

    return documents.withColumn(output_col, quality_score.asNondeterministic()("text"))


def filter_by_quality(
    documents: DataFrame, model: QualityModel, min_score: float
) -> DataFrame:
    """Return the documents that score at least `min_score`, with their columns unchanged."""
    score_col = "_" + max(documents.columns, key=len)
    return (
        score(documents, model, score_col)
        .filter(col(f"`{score_col}`") >= min_score)
        .drop(score_col)
    )
