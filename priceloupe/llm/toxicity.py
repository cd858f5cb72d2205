"""A toxicity classifier on character n-grams with naive Bayes features (Wang and Manning, 2012).

Each n-gram's log-count ratio between toxic and non-toxic texts is computed from all labelled texts.
The presence of an n-gram, scaled by that ratio, is a feature of a logistic regression.
Character n-grams need no word list, work in any language, and catch inflected or misspelt abuse.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from priceloupe.llm.support.batches import sorted_distinct, text_udf
from priceloupe.llm.support.counters import count_buckets
from priceloupe.llm.support.fitting import IndicatorMatrix, minimise
from priceloupe.llm.support.hashing import HASH_MULTIPLIER
from priceloupe.llm.support.steps import (
    bounded_sample,
    stored_steps,
    encode_utf8,
    with_struct_fields,
)
from priceloupe.operators.lookup import Lookup
from priceloupe.storage import materialize

NGRAM_LENGTHS = range(3, 8)

_HASH_BITS = 22
_NUM_BUCKETS = 1 << _HASH_BITS
_BLOCK_SIZE = 1 << 16

# Even across all buckets, a G statistic this high is unlikely to occur by chance.
_STRONG_EVIDENCE_THRESHOLD = 30

_PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)


@dataclass(frozen=True)
class ToxicityModel:
    """The selected n-gram hash buckets (``cells``), their logit weights, and the bias term."""

    cells: np.ndarray
    weights: np.ndarray
    bias: float


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    min_g_statistic: float = 12.0,
    min_lift: float = 2.0,
    max_fitted_rows: int = 100_000,
    max_fitted_ngrams: int = 4_000_000,
    penalty: float = 1.0,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Train a classifier on the documents labelled 1 (toxic) or 0 in ``labels``, joined by id.

    Log-count ratios use all labelled documents. An n-gram is selected if its G statistic reaches
    ``min_g_statistic`` and it is at least ``min_lift`` times as common in one class as in the other;
    weaker associations would add up in long texts. The regression is fitted on a sample of at most
    ``max_fitted_rows`` documents, reduced further to keep the total feature count to about
    ``max_fitted_ngrams``. The L2 ``penalty`` shrinks the weights of features with strong evidence
    towards a shared value, so those missing from the sample still contribute through their ratios.

    Null ids and null or invalid labels are ignored; a document with both labels is toxic.
    Null texts are treated as empty and documents are not deduplicated. If either class is missing,
    the model has no features and predicts the smoothed base rate for every text.
    """
    labels_df = labels.select(id_column, F.col(label_column).cast("double")).toDF(
        "id", "label"
    )
    labels_df = labels_df.filter(F.col("label").isin(0, 1)).groupBy("id")
    labels_df = labels_df.agg(F.max("label").cast("int").alias("label"))
    texts_df = documents.select(id_column, encode_utf8(text_column)).toDF("id", "text")
    with stored_steps(documents.sparkSession, "toxicity") as work_folder:
        training_df = (
            Lookup(labels_df, ["id"], work_folder)
            .join(texts_df)
            .select("text", "label")
        )
        # Two extra buckets after the n-gram buckets hold the document count for each class.
        counts = count_buckets(
            training_df,
            lambda text, label: 2
            * np.append(_distinct_ngram_buckets(text), _NUM_BUCKETS)
            + label,
            2 * _NUM_BUCKETS + 2,
        ).reshape(-1, 2)
        buckets, log_ratios, has_strong_evidence = _select_features(
            counts[:-1], counts[-1], min_g_statistic, min_lift
        )

        feature_index = _build_feature_index(buckets)
        features_udf = text_udf(
            lambda text: _extract_features(text, feature_index), "array<int>"
        )
        features_df = training_df.select(
            features_udf("text"), "label", F.xxhash64("text")
        )
        features_df = materialize(
            features_df.toDF("features", "label", "text_hash"), work_folder
        )
        avg_features_per_row = (
            features_df.agg(F.avg(F.size("features"))).first()[0] or 1
        )
        max_sample_rows = min(
            max_fitted_rows, math.ceil(max_fitted_ngrams / avg_features_per_row)
        )
        sample = bounded_sample(features_df, max_sample_rows).toArrow()
    feature_matrix = IndicatorMatrix(sample["features"].to_numpy(), len(buckets))
    weights, bias = _fit_logistic_regression(
        feature_matrix,
        log_ratios,
        has_strong_evidence,
        sample["label"].to_numpy(),
        penalty,
    )
    return ToxicityModel(buckets, weights, bias)


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel,
    text_column: str = "text",
    output: str = "score",
) -> DataFrame:
    """Add each document's toxicity probability as ``output``, replacing any column of that name.

    The score depends only on the full text. Null or empty text scores the same as text with no
    known n-grams. Rows are scored independently, so duplicates and empty input need no special case.
    """
    feature_index = _build_feature_index(model.cells)

    def score(text: bytes) -> float:
        return _sigmoid(
            model.bias + model.weights[_extract_features(text, feature_index)].sum()
        )

    scores = text_udf(score, "double")(encode_utf8(text_column))
    return with_struct_fields(documents, F.struct(scores.alias(output)))


def _iter_ngram_buckets(text: bytes) -> Iterator[np.ndarray]:
    """Yield n-gram hash buckets in blocks, after lowercasing and replacing ASCII punctuation."""
    normalized = (
        f" {text.translate(_PUNCTUATION_TO_SPACE).decode(errors='replace').lower()} "
    )
    for start in range(0, len(normalized), _BLOCK_SIZE):
        block = normalized[start : start + _BLOCK_SIZE + NGRAM_LENGTHS[-1] - 1].encode(
            "utf-32-le"
        )
        code_points = np.frombuffer(block, "<u4").astype(np.uint64)
        hashes = [code_points * HASH_MULTIPLIER]
        for offset in range(1, NGRAM_LENGTHS[-1]):
            hashes.append((hashes[-1][:-1] + code_points[offset:]) * HASH_MULTIPLIER)
        yield (
            np.concatenate(hashes[NGRAM_LENGTHS[0] - 1 :]) >> (64 - _HASH_BITS)
        ).view(np.int64)


def _distinct_ngram_buckets(text: bytes) -> np.ndarray:
    distinct_buckets = np.empty(0, np.int32)
    for buckets in _iter_ngram_buckets(text):
        distinct_buckets = sorted_distinct(
            np.concatenate([distinct_buckets, buckets], dtype=np.int32)
        )
    return distinct_buckets


def _build_feature_index(buckets: np.ndarray) -> np.ndarray:
    """Map each hash bucket to its feature index, or -1 if it was not selected."""
    feature_index = np.full(_NUM_BUCKETS, -1, np.min_scalar_type(-len(buckets) - 1))
    feature_index[buckets] = np.arange(len(buckets))
    return feature_index


def _extract_features(text: bytes, feature_index: np.ndarray) -> np.ndarray:
    feature_blocks = (
        feature_index.take(buckets) for buckets in _iter_ngram_buckets(text)
    )
    return sorted_distinct(
        np.concatenate([block[block >= 0] for block in feature_blocks], dtype=np.int32)
    )


def _select_features(
    counts: np.ndarray,
    class_counts: np.ndarray,
    min_g_statistic: float,
    min_lift: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the discriminative buckets, their log-count ratios, and a strong-evidence mask."""
    blocks = np.array_split(counts, _NUM_BUCKETS // _BLOCK_SIZE)
    g_statistics = np.concatenate(
        [_g_statistic(block, class_counts) for block in blocks]
    )
    buckets = np.flatnonzero(g_statistics >= min_g_statistic)
    totals = counts.sum(axis=0, dtype=float) + np.count_nonzero(counts.any(axis=1))
    frequencies = (counts[buckets] + 1.0) / totals
    log_ratios = np.log(frequencies[:, 1] / frequencies[:, 0])
    has_min_lift = np.abs(log_ratios) >= math.log(min_lift)
    return (
        buckets[has_min_lift],
        log_ratios[has_min_lift],
        g_statistics[buckets[has_min_lift]] >= _STRONG_EVIDENCE_THRESHOLD,
    )


def _g_statistic(counts: np.ndarray, class_counts: np.ndarray) -> np.ndarray:
    def log_likelihood(observed: np.ndarray) -> np.ndarray:
        proportions = observed.clip(min=1) / observed.sum(axis=-1, keepdims=True).clip(
            min=1
        )
        return (observed * np.log(proportions)).sum(axis=-1)

    g_statistics = np.zeros(len(counts), np.float32)
    nonempty_buckets = np.flatnonzero(counts[:, 0] | counts[:, 1])
    split_log_likelihood = log_likelihood(counts[nonempty_buckets]) + log_likelihood(
        class_counts - counts[nonempty_buckets]
    )
    g_statistics[nonempty_buckets] = 2 * (
        split_log_likelihood - log_likelihood(class_counts)
    )
    return g_statistics


def _fit_logistic_regression(
    feature_matrix: IndicatorMatrix,
    log_ratios: np.ndarray,
    has_strong_evidence: np.ndarray,
    labels: np.ndarray,
    penalty: float,
) -> tuple[np.ndarray, float]:
    """Fit on features scaled by ``log_ratios``; return the weights (scale included) and the bias."""

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        feature_weights = params[:-2]
        shared_weight = params[-2]
        bias = params[-1]
        # A pseudo-observation with no features and a target of 0.1 keeps the bias finite.
        logits = (
            np.append(
                feature_matrix.times(
                    (
                        (feature_weights + shared_weight * has_strong_evidence)
                        * log_ratios
                    )[:, None]
                ),
                0,
            )
            + bias
        )
        targets = np.append(labels, 0.1)
        residuals = _sigmoid(logits) - targets
        weight_gradient = (
            log_ratios * feature_matrix.transposed_times(residuals[:-1, None])[:, 0]
        )
        log_loss = (np.logaddexp(0, logits) - targets * logits).sum()
        penalised_params = np.append(params[:-1], 0)
        gradient = (
            np.append(
                weight_gradient,
                [weight_gradient @ has_strong_evidence, residuals.sum()],
            )
            + penalty * penalised_params
        )
        return log_loss + penalty / 2 * penalised_params @ penalised_params, gradient

    fitted_params = minimise(loss_and_gradient, np.zeros(len(log_ratios) + 2))
    return (
        fitted_params[:-2] + fitted_params[-2] * has_strong_evidence
    ) * log_ratios, float(fitted_params[-1])


def _sigmoid(logits: np.ndarray | float) -> np.ndarray | float:
    return np.exp(-np.logaddexp(0, -logits))
