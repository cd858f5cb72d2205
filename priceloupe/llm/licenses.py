"""Detect the licence of each document.

Each paragraph is classified by multinomial logistic regression on word unigrams and bigrams. The
bias of the ``unknown`` class and the confidence of all classes are calibrated on a holdout set. A
predicted family is confirmed only if the paragraph also contains most of the n-grams of one of that
family's templates. Windows of consecutive lines are classified in the same way, so notices are
detected regardless of line wrapping.

The model is embedded in the query plan as literals, so a scan is a single projection in the JVM,
with no shuffle and no Python UDFs.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from priceloupe.llm.license_notices import TEMPLATES, UNKNOWN
from priceloupe.llm.support.fitting import IndicatorMatrix, cross_entropy, minimise
from priceloupe.llm.support.steps import bounded_sample, with_struct_fields

_HOLDOUT_MODULUS = 5


@dataclass(frozen=True)
class LicenseModel:
    """A calibrated classifier. The first family is ``unknown``; features are hashed n-grams."""

    families: list[str]
    ngrams: list[int]
    weights: np.ndarray
    bias: np.ndarray
    templates: list[list[list[int]]]


def labelled_paragraphs(
    spark: SparkSession, examples: Iterable[tuple[str, str]]
) -> DataFrame:
    """Create a DataFrame of ``text`` and ``family``, embedded in the query plan as a literal."""
    rows = [{"text": text, "family": family} for text, family in examples]
    rows_literal = _nested_literal(rows, "array<struct<text string, family string>>")
    return spark.range(1, numPartitions=1).select(F.inline(rows_literal))


def train_license_model(
    paragraphs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    max_rows: int = 20_000,
    l2_penalty: float = 0.1,
) -> LicenseModel:
    """Train a classifier on at most ``max_rows`` paragraphs with ``text`` and ``family`` columns.

    A family that is null or has no template is treated as ``unknown``; null texts are ignored. The
    vocabulary contains all template n-grams plus any that occur in at least three rows. A fifth of
    the rows is held out for calibration. With empty input, the model always predicts ``unknown``.
    """
    families = [UNKNOWN, *templates]
    template_examples = [
        (text, family) for family, texts in templates.items() for text in texts
    ]
    template_rows = _collect_ngrams(
        labelled_paragraphs(paragraphs.sparkSession, template_examples)
    )
    valid_paragraphs = paragraphs.select("text", "family").filter(
        F.col("text").isNotNull()
    )
    sample = _collect_ngrams(bounded_sample(valid_paragraphs, max_rows))

    counts = Counter(ngram for ngrams, _ in sample for ngram in ngrams)
    frequent_ngrams = {ngram for ngram, count in counts.items() if count > 2}
    vocabulary = sorted(frequent_ngrams.union(*(ngrams for ngrams, _ in template_rows)))
    ngram_to_index = {ngram: index for index, ngram in enumerate(vocabulary)}

    def to_indices(ngrams: list[int]) -> list[int]:
        return [ngram_to_index[ngram] for ngram in ngrams if ngram in ngram_to_index]

    def encode_rows(rows: list) -> tuple[IndicatorMatrix, np.ndarray]:
        labels = [
            families.index(family) if family in templates else 0 for _, family in rows
        ]
        features = IndicatorMatrix(
            [to_indices(ngrams) for ngrams, _ in rows], len(vocabulary)
        )
        return features, np.array(labels, int)

    holdout_features, holdout_labels = encode_rows(sample[::_HOLDOUT_MODULUS])
    del sample[::_HOLDOUT_MODULUS]
    weights, bias = _fit_classifier(*encode_rows(sample), len(families), l2_penalty)
    logit_scale, unknown_shift = _calibrate(
        holdout_features.times(weights) + bias, holdout_labels
    )
    bias = logit_scale * bias
    bias[0] += unknown_shift
    family_templates = [
        [to_indices(ngrams) for ngrams, label in template_rows if label == name]
        for name in families
    ]
    return LicenseModel(
        families, vocabulary, logit_scale * weights, bias, family_templates
    )


def scan_licenses(
    documents: DataFrame,
    model: LicenseModel,
    min_probability: float = 0.5,
    min_template_share: float = 0.7,
    text_column: str = "text",
    paragraph_break: str = "\n",
) -> DataFrame:
    """Add each document's ``findings``, confirmed ``licenses`` and most probable ``license``.

    A finding is a ``paragraph`` (zero-based index) classified as a known ``family`` with at least
    ``min_probability``. It is ``confirmed`` if its ``template_share``, the largest fraction of a
    template's n-grams that it contains, is at least ``min_template_share``. ``license`` is the
    confirmed family with the highest probability (the last alphabetically on ties), or ``unknown``
    if there is none. ``paragraph_break`` is a regex; by default each line is a paragraph.

    A notice may span several paragraphs but cannot cross one without words. The shortest window
    that confirms its family is reported at the index of its first paragraph.

    The three output columns overwrite any of the same name; other columns are preserved. Null or
    empty texts have no findings. Rows are processed independently, so duplicate rows and empty
    input need no special handling.
    """

    def classify(features: Column, first_line: Column, last_line: Column) -> Column:
        def build_finding(prediction: Column) -> Column:
            coverage = _template_coverage(features, prediction["number"], model)
            fields = {
                "paragraph": first_line,
                "probability": prediction["probability"],
                "family": _nested_literal(model.families, "array<string>")[
                    prediction["number"]
                ],
                "template_share": coverage,
                "confirmed": coverage >= min_template_share,
                "number": prediction["number"],
                "features": features,
                "last": last_line,
            }
            is_known = (prediction["number"] > 0) & (
                prediction["probability"] >= min_probability
            )
            return F.when(
                is_known, F.struct(*(fields[name].alias(name) for name in fields))
            )

        return _let(_predict_family(features, model), build_finding)

    def summarise(findings: Column) -> Column:
        confirmed = F.filter(findings, lambda finding: finding["confirmed"])
        sort_keys = F.transform(
            confirmed, lambda finding: finding.dropFields("paragraph")
        )
        return F.struct(
            F.coalesce(F.array_max(sort_keys)["family"], F.lit(UNKNOWN)).alias(
                "license"
            ),
            F.array_sort(F.array_distinct(confirmed["family"])).alias("licenses"),
            findings.alias("findings"),
        )

    paragraphs = F.split(F.coalesce(text_column, F.lit("")), paragraph_break)
    predictions = _let(
        _extract_line_features(paragraphs, model),
        lambda lines: _classify_line_windows(lines, classify, model),
    )
    findings = _let(
        predictions, lambda predictions: _select_detections(predictions, model)
    )
    return with_struct_fields(documents, _let(findings, summarise))


def _extract_line_features(paragraphs: Column, model: LicenseModel) -> Column:
    """Return each line's word count (``words``), ``features`` and ``bridge``.

    ``bridge`` is the feature for the bigram that spans the preceding line break.
    """

    def featurise_lines(lines: Column) -> Column:
        def featurise_line(words: Column, i: Column) -> Column:
            boundary_bigram = F.xxhash64(
                F.try_element_at(F.get(lines, i - 1), F.lit(-1)), F.get(words, 0)
            )
            return F.struct(
                F.size(words).alias("words"),
                _lookup_feature_indices(_unigram_and_bigram_hashes(words), model).alias(
                    "features"
                ),
                _lookup_feature_indices(F.array(boundary_bigram), model).alias(
                    "bridge"
                ),
            )

        return F.transform(lines, featurise_line)

    return _let(F.transform(paragraphs, _words), featurise_lines)


def _classify_line_windows(
    lines: Column, classify: Callable[..., Column], model: LicenseModel
) -> Column:
    """For each line, classify the windows of one or more lines that start there."""
    # Extend a window until its interior lines are too long for any template to span both ends.
    max_template_size = max(
        (len(template) for family in model.templates for template in family), default=0
    )

    def extend_window(acc: Column, words: Column) -> Column:
        can_extend = (words > 0) & (acc[1] < max_template_size)
        return F.when(can_extend, F.array(acc[0] + 1, acc[1] + words)).otherwise(
            F.array(acc[0], F.lit(max_template_size))
        )

    def classify_from_line(first_line: Column, start: Column) -> Column:
        def classify_window(extra_lines: Column) -> Column:
            def classify_features(features: Column) -> Column:
                return classify(features, start, start + extra_lines)

            next_lines = F.slice(lines, start + 2, extra_lines)
            extra_features = F.flatten(
                F.concat(next_lines["features"], next_lines["bridge"])
            )
            # A window whose first or last line has no features is equivalent to a shorter one.
            ends_have_features = (F.size(first_line["features"]) > 0) & (
                F.size(lines[start + extra_lines]["features"]) > 0
            )
            features = F.array_union(first_line["features"], extra_features)
            return F.when(
                (extra_lines == 0) | ends_have_features,
                _let(features, classify_features),
            )

        next_word_counts = F.slice(lines, start + 2, max_template_size)["words"]
        max_extra_lines = F.aggregate(
            next_word_counts, F.array(F.lit(0), F.lit(0)), extend_window
        )[0]
        return F.transform(F.sequence(F.lit(0), max_extra_lines), classify_window)

    return F.transform(lines, classify_from_line)


def _select_detections(predictions: Column, model: LicenseModel) -> Column:
    """Select single-line predictions and the shortest windows that confirm a family.

    The start of a wrapped notice may be misclassified as a related family. Such a partial match is
    dropped if all its supporting n-grams belong to the family of a window that extends past it.
    """

    def select_shortest(windows: Column, start: Column) -> Column:
        def should_keep(window: Column, extra_lines: Column) -> Column:
            def confirms_same_family(other: Column) -> Column:
                return (
                    other["confirmed"] & (other["number"] == window["number"])
                ).eqNullSafe(True)

            def has_shorter_match(offset: Column) -> Column:
                subwindows = F.slice(
                    predictions[start + offset],
                    1,
                    F.least(extra_lines, extra_lines - offset + 1),
                )
                return F.exists(subwindows, confirms_same_family)

            is_shortest = window["confirmed"] & ~F.exists(
                F.sequence(F.lit(0), extra_lines), has_shorter_match
            )
            return window.isNotNull() & ((extra_lines == 0) | is_shortest)

        return F.filter(windows, should_keep)

    def drop_partial_matches(windows_by_line: Column) -> Column:
        def is_complete(window: Column) -> Column:
            def extends_match(other: Column) -> Column:
                return (other["last"] > window["last"]) & _matches_template(
                    other["number"], window, model
                )

            overlapping = F.slice(
                windows_by_line,
                window["paragraph"] + 1,
                window["last"] - window["paragraph"] + 1,
            )
            return ~F.exists(F.flatten(overlapping), extends_match)

        detections = F.filter(F.flatten(windows_by_line), is_complete)
        return F.transform(
            detections, lambda window: window.dropFields("number", "features", "last")
        )

    return _let(F.transform(predictions, select_shortest), drop_partial_matches)


def _matches_template(
    family_index: Column, prediction: Column, model: LicenseModel
) -> Column:
    """Check whether a template of the family has all n-grams counted in ``template_share``."""
    templates = _nested_literal(model.templates, "array<array<array<int>>>")

    def is_covered(template: Column) -> Column:
        matched = F.array_intersect(template, prediction["features"])
        is_best = (
            F.try_divide(F.size(matched), F.size(template))
            == prediction["template_share"]
        )
        missing_counts = F.transform(
            templates[family_index],
            lambda other: F.size(F.array_except(matched, other)),
        )
        return is_best & F.array_contains(missing_counts, 0)

    return F.exists(templates[prediction["number"]], is_covered).eqNullSafe(True)


def _nested_literal(value: object, data_type: str) -> Column:
    """Build a nested literal from JSON in one call from Python. The optimiser parses it once."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` so that it is evaluated once, however often ``body`` references it."""
    return F.transform(F.array(value), body)[0]


def _drop_nulls(values: Column) -> Column:
    return F.filter(values, lambda value: value.isNotNull())


def _words(paragraph: Column) -> Column:
    """Tokenise a paragraph into lowercase words and hash each one."""
    words = F.regexp_extract_all(F.lower(paragraph), F.lit(r"[\p{L}\p{N}]+"), 0)
    return F.transform(words, lambda word: F.xxhash64(word))


def _unigram_and_bigram_hashes(words: Column) -> Column:
    """Return the word hashes followed by the hashes of their bigrams."""
    next_words = F.slice(words, 2, F.size(words))
    return F.concat(
        words, F.transform(next_words, lambda word, i: F.xxhash64(words[i], word))
    )


def _collect_ngrams(paragraphs: DataFrame) -> list:
    ngrams = _let(_words(F.col("text")), _unigram_and_bigram_hashes)
    return paragraphs.select(F.array_distinct(ngrams), "family").collect()


def _lookup_feature_indices(ngrams: Column, model: LicenseModel) -> Column:
    """Map known n-grams to feature indices with a hash table, as Spark map lookups are linear."""
    mask = (1 << len(model.ngrams).bit_length()) - 1
    buckets: list[dict[int, int]] = [{} for _ in range(mask + 1)]
    for index, ngram in enumerate(model.ngrams):
        buckets[ngram & mask][ngram] = index
    keys = _nested_literal([list(bucket) for bucket in buckets], "array<array<long>>")
    values = _nested_literal(
        [[None, *bucket.values()] for bucket in buckets], "array<array<int>>"
    )

    def lookup_index(ngram: Column) -> Column:
        bucket = ngram.bitwiseAND(mask)
        return values[bucket][F.array_position(keys[bucket], ngram)]

    return F.array_distinct(_drop_nulls(F.transform(ngrams, lookup_index)))


def _predict_family(features: Column, model: LicenseModel) -> Column:
    """Return the top family's index (``number``) and ``probability``. Ties go to ``unknown``."""
    weights = _nested_literal(model.weights.round(4).tolist(), "array<array<double>>")

    def add_weights(logits: Column, feature: Column) -> Column:
        return F.zip_with(
            logits, weights[feature], lambda logit, weight: logit + weight
        )

    def select_top_class(logits: Column) -> Column:
        max_logit = F.array_max(logits)
        sum_exp = F.aggregate(
            logits, F.lit(0.0), lambda acc, logit: acc + F.exp(logit - max_logit)
        )
        family_index = F.array_position(logits, max_logit) - 1
        return F.struct(
            family_index.alias("number"), (1 / sum_exp).alias("probability")
        )

    return F.aggregate(
        features,
        _nested_literal(model.bias.tolist(), "array<double>"),
        add_weights,
        select_top_class,
    )


def _template_coverage(
    features: Column, family_index: Column, model: LicenseModel
) -> Column:
    def compute_coverage(template: Column) -> Column:
        return F.try_divide(
            F.size(F.array_intersect(template, features)), F.size(template)
        )

    templates = _nested_literal(model.templates, "array<array<array<int>>>")[
        family_index
    ]
    return F.array_max(F.transform(templates, compute_coverage))


def _fit_classifier(
    features: IndicatorMatrix, labels: np.ndarray, num_classes: int, l2_penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, errors = cross_entropy(features.times(params[:-1]) + params[-1], labels)
        gradient = np.vstack([features.transposed_times(errors), errors.sum(axis=0)])
        return (
            loss + l2_penalty / 2 * np.vdot(params, params),
            gradient + l2_penalty * params,
        )

    fitted_params = minimise(
        loss_and_gradient, np.zeros((features.width + 1, num_classes))
    )
    return fitted_params[:-1], fitted_params[-1]


def _calibrate(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the logit scale (inverse temperature) and ``unknown`` bias shift on the holdout set."""
    identity_params = np.array([1.0, 0.0])
    is_unknown = np.arange(logits.shape[1]) == 0

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, errors = cross_entropy(
            params[0] * logits + params[1] * is_unknown, labels
        )
        gradient = np.array([np.vdot(errors, logits), errors[:, 0].sum()])
        return (
            loss + ((params - identity_params) ** 2).sum() / 2,
            gradient + params - identity_params,
        )

    return tuple(minimise(loss_and_gradient, identity_params))
