"""Evaluate the toxicity classifier on held-out texts."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from priceloupe.llm import queries
from priceloupe.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.corpora import (
    create_documents_df,
    preserves_conflicting_columns,
    get_physical_plan,
    generate_text,
    generate_vocabulary,
)

# Synthetic insults used as toxic words in the tests.
TOXIC_WORDS = ["grobnitz", "flörbag", "snarkwort"]


def create_labels_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(600)]
    texts = [
        (n, f"{generate_text(rng, 30)} {generate_text(rng, toxic, TOXIC_WORDS)}")
        for n, toxic in labels
    ]
    edge_case_labels = [(None, 1), (1, None), (2, 7), (5, 0), (9999, 1), (700, 0)]
    tables = create_documents_df(
        spark, [*texts, (700, None), (None, "x")]
    ), create_labels_df(spark, labels + edge_case_labels)
    return train_toxicity_model(*tables, max_fitted_rows=500)


def test_detects_inflected_insults_at_any_position_and_handles_edge_cases(spark, model):
    filler = "calm words " * 100_000
    toxic = [
        "You GROBNITZ!",
        "such FLÖRBAGS",
        f"{filler}snarkwort",
        f"{' ' * 65_530}grobnitz",
    ]
    clean = [None, "", "same", "same", filler, generate_text(random.Random(1), 40)]
    scored_df = score_toxicity(
        create_documents_df(spark, [(None, text) for text in toxic + clean]), model
    )
    assert (
        get_physical_plan(scored_df.filter("score < 0.3")).count("ArrowEvalPython") == 1
    )
    result = scored_df.collect()
    assert [row.score >= 0.3 for row in result] == [True] * len(toxic) + [False] * len(
        clean
    )
    assert all(0 <= row.score <= 1 for row in result) and preserves_conflicting_columns(
        result
    )
    assert score_toxicity(create_documents_df(spark, []), model).collect() == []


def test_learns_large_toxic_vocabulary_mostly_absent_from_fitted_sample(spark):
    rng = random.Random(2)
    insults = [f"{word}{word[::-1]}" for word in generate_vocabulary(2000, seed=9)]
    texts = [
        f"{generate_text(rng, 6)} {insults[n // 4 % 2000] * (n % 4 == 0)}"
        for n in range(100_000)
    ]
    labels_df = create_labels_df(
        spark, [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(len(texts))]
    )
    model = train_toxicity_model(
        create_documents_df(spark, enumerate(texts)), labels_df, max_fitted_rows=2000
    )
    held_out_rows = [
        (n, f"{generate_text(rng, 6)} {insults[n // 2] * (n % 2)}") for n in range(4000)
    ]
    result = score_toxicity(create_documents_df(spark, held_out_rows), model).collect()
    assert sum((row.score >= 0.3) == row.doc_id % 2 for row in result) >= 0.99 * len(
        result
    )


@pytest.mark.parametrize("marks", [[], [(1, 0)]])
def test_predicts_non_toxic_when_trained_without_positive_labels(spark, marks):
    documents_df = create_documents_df(spark, [(1, "some text")])
    baseline_model = train_toxicity_model(documents_df, create_labels_df(spark, marks))
    assert 0 < score_toxicity(documents_df, baseline_model).first().score < 0.3


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir):
    documents_df, labels_df = (
        queries.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    flipped_df = labels_df.withColumn(
        "toxic", F.abs(queries.is_held_out().cast("int") - F.col("toxic"))
    )
    first, second = (
        queries.fit_toxicity(documents_df, df) for df in (labels_df, flipped_df)
    )
    assert np.array_equal(first.cells, second.cells) and np.allclose(
        first.weights, second.weights
    )


def test_toxicity_scores_query_precision_and_recall_on_held_out_documents(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = dict(
        queries.read_table(spark, data_dir, "labels")
        .select("doc_id", "toxic")
        .collect()
    )
    result = queries.toxicity_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in result
    )
    assert all(row.predicted == (row.score >= 0.3) for row in result)
    predictions_and_labels = [
        (row.predicted, labels.get(row.doc_id)) for row in result if row.held_out
    ]
    true_positives = predictions_and_labels.count((1, 1))
    assert (
        true_positives / (true_positives + predictions_and_labels.count((1, 0))) >= 0.9
    )
    assert (
        true_positives / (true_positives + predictions_and_labels.count((0, 1))) >= 0.9
    )
