"""An SVM text classifier with naive Bayes features (NBSVM; Wang and Manning, "Baselines and bigrams", 2012).

Each text is represented by binary features for its hashed word and word-shape n-grams. Features are scaled by their
log-count ratio between high- and low-quality texts, and each vector is L2-normalized. A linear model with hinge loss
is fitted to these vectors by dual coordinate descent (Hsieh et al., 2008).
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrays import (
    PRIMARY_HASH_BASE,
    to_list_array,
    flat_values,
    mix64,
    offsets_to_segment_ids,
    run_start_mask,
    sorted_distinct,
)
from tickloom.llm.batches import (
    Columns,
    map_batches,
    deduplicate_by_id,
    sanitize_text,
    with_batch_columns,
)
from tickloom.llm.words import Words
from tickloom.sources.workspace import materialize

_FEATURE_BITS = 20
_NUM_FEATURES = 1 << _FEATURE_BITS
_MAX_WORD_NGRAM = 2
_MAX_SHAPE_NGRAM = 3

# Word shapes map uppercase letters to "A", lowercase letters and non-ASCII bytes to "a", and digits to "0".
_SHAPE_OF_BYTE = np.arange(256, dtype=np.uint64)
_SHAPE_OF_BYTE[ord("A") : ord("Z") + 1] = ord("A")
_SHAPE_OF_BYTE[ord("a") : ord("z") + 1] = _SHAPE_OF_BYTE[0x80:] = ord("a")
_SHAPE_OF_BYTE[ord("0") : ord("9") + 1] = ord("0")

_MAX_EPOCHS = 40
_TOLERANCE = 0.05

# A text on the SVM margin scores about 0.95 or 0.05.
_SIGMOID_SCALE = 3.0


class QualityModel(NamedTuple):
    """Model parameters: a log-count ratio and weight for each hashed n-gram, plus the intercept."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 20_000,
    max_training_bytes: int = 32 << 20,
    penalty: float = 1.0,
    smoothing: float = 1.0,
) -> QualityModel:
    """Train on the ``text`` of documents whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    Training documents are sampled by id hash, up to ``max_examples`` documents and ``max_training_bytes`` of text.
    ``penalty`` is the hinge loss weight (the SVM's C parameter), and ``smoothing`` is the additive smoothing applied
    to n-gram counts.

    Other label values and labels with no matching document are ignored. If a document has multiple labels, the lowest
    is used. With no training examples, the model scores every text 0.5.
    """
    valid_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    texts = deduplicate_by_id(docs.select("doc_id", sanitize_text()))
    sizes = texts.select("doc_id", F.octet_length("text").alias("bytes")).filter(
        F.col("bytes") <= max_training_bytes
    )
    labelled = materialize(sizes.join(valid_labels, "doc_id"))
    # Sample by hash before sorting; otherwise every task would send its own top rows to the single merging task.
    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(max(labelled.count(), 1)))
    candidates = (
        labelled.filter(bucket < max_examples)
        .orderBy(bucket, "doc_id")
        .limit(max_examples)
        .toArrow()
    )
    selected = candidates.filter(
        np.cumsum(candidates["bytes"].to_numpy(), dtype=np.int64) <= max_training_bytes
    )
    if not selected.num_rows:
        return QualityModel(*np.zeros((2, _NUM_FEATURES), np.float32), 0.0)

    sample = texts.join(
        F.broadcast(docs.sparkSession.createDataFrame(selected)), "doc_id"
    )
    featurized = map_batches(
        sample.select(F.xxhash64("doc_id"), F.col("quality") == 1, "text"),
        "place long, is_good boolean, features array<int>",
        lambda sort_keys, is_positive, batch: [
            sort_keys,
            is_positive,
            to_list_array(*_extract_features(batch)),
        ],
    )
    examples = featurized.toArrow().sort_by("place")
    features, offsets = flat_values(examples["features"].combine_chunks())
    rows = np.split(features, offsets[1:-1])
    is_positive = examples["is_good"].to_numpy()
    ratios = _log_count_ratios(rows, is_positive, smoothing)
    weights, bias = fit_linear_svm(
        rows, ratios, np.where(is_positive, 1.0, -1.0), penalty
    )
    return QualityModel(ratios.astype(np.float32), weights.astype(np.float32), bias)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` in [0, 1] for the full ``text``, and ``predicted`` (1 if the score is at least 0.5, else 0).

    Null or blank texts are scored using only the intercept. Rows are scored independently, so duplicates are preserved
    and empty input returns no rows. Existing ``score`` and ``predicted`` columns are overwritten; others pass through.
    """
    scored = with_batch_columns(
        docs, [sanitize_text()], "score double", partial(_scores, model)
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def fit_linear_svm(
    rows: Sequence[np.ndarray], scales: np.ndarray, labels: np.ndarray, penalty: float
) -> tuple[np.ndarray, float]:
    """Fit a linear SVM on scaled, L2-normalized binary features and return its weights and intercept.

    Each step optimizes one example's dual variable within ``[0, penalty]`` and updates the weights accordingly.
    The intercept is the weight of an extra constant feature with value 1.
    """
    weights = np.zeros(len(scales))
    bias = 0.0
    duals = np.zeros(len(rows))
    norms = [np.linalg.norm(scales[row]) for row in rows]
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_gradient = 0.0
        for idx in rng.permutation(len(rows)):
            row, label, norm = rows[idx], labels[idx], norms[idx]
            values = scales.take(row) / (norm or 1)
            gradient = label * (weights.take(row) @ values + bias) - 1
            dual = min(max(duals[idx] - gradient / (2 if norm else 1), 0.0), penalty)
            if step := label * (dual - duals[idx]):
                weights[row] += step * values
                bias, duals[idx], max_gradient = (
                    bias + step,
                    dual,
                    max(max_gradient, abs(gradient)),
                )
        if max_gradient < _TOLERANCE:
            break
    return weights, float(bias)


def _log_count_ratios(
    rows: Sequence[np.ndarray], is_positive: np.ndarray, smoothing: float
) -> np.ndarray:
    """Compute log-count ratios (0 if unseen). Smoothing scales with class size so rare n-grams favour neither class."""
    counts = np.zeros((2, _NUM_FEATURES))
    for row, positive in zip(rows, is_positive):
        counts[int(positive), row] += 1
    totals = np.maximum(counts.sum(axis=1, keepdims=True), 1)
    negative, positive = counts / totals + smoothing / totals.min()
    return np.log(positive / negative)


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct hashed n-grams as a flat array, along with the per-text offsets."""
    words = Words(texts)
    row_ids = offsets_to_segment_ids(words.bounds)
    keys = []
    for hashes, max_n in (
        (words.hashes(), _MAX_WORD_NGRAM),
        (_hash_word_shapes(words, row_ids), _MAX_SHAPE_NGRAM),
    ):
        ngrams = np.zeros(len(hashes) + 1, np.uint64)
        for shift in range(max_n):
            ngrams = (ngrams[:-1] + hashes[shift:]) * PRIMARY_HASH_BASE
            packed_keys = row_ids[shift:] << _FEATURE_BITS | (
                ngrams >> 64 - _FEATURE_BITS
            ).view(np.int64)
            keys.append(packed_keys[row_ids[shift:] == row_ids[: len(ngrams)]])
    key_dtype = np.min_scalar_type(len(texts) << _FEATURE_BITS)
    distinct = sorted_distinct(np.concatenate(keys, dtype=key_dtype, casting="unsafe"))
    offsets = np.searchsorted(
        distinct, np.arange(len(texts) + 1, dtype=key_dtype) << _FEATURE_BITS
    )
    return (distinct % _NUM_FEATURES).astype(np.int32), offsets


def _hash_word_shapes(words: Words, row_ids: np.ndarray) -> np.ndarray:
    """Hash the character classes of each word's first, middle and last byte, and whether it repeats the prior word."""
    codes, _ = words.numbered
    shapes = (run_start_mask(codes) | run_start_mask(row_ids)).astype(np.uint64)
    for positions in (words.starts, (words.starts + words.ends) // 2, words.ends - 1):
        shapes = shapes << 8 | _SHAPE_OF_BYTE[words.data[positions]]
    return mix64(shapes)


def _scores(model: QualityModel, texts: pa.Array) -> Columns:
    features, offsets = _extract_features(texts)
    row_ids = offsets_to_segment_ids(offsets)
    ratios = model.ratios.take(features)
    norms = np.sqrt(np.bincount(row_ids, ratios * ratios, len(texts)))
    dot_products = np.bincount(
        row_ids, ratios * model.weights.take(features), len(texts)
    )
    margins = dot_products / np.where(norms > 0, norms, 1) + model.bias
    return [(1 + np.tanh(_SIGMOID_SCALE * margins / 2)) / 2]
