"""Test that models produce the same predictions after a save/load round trip."""

import pytest
from pyspark.errors import AnalysisException

from priceloupe.llm import queries
from priceloupe.llm.license_notices import generate_notice_examples
from priceloupe.llm.licenses import (
    labelled_paragraphs,
    scan_licenses,
    train_license_model,
)
from priceloupe.llm.main_text import (
    extract_main_text,
    labelled_layouts,
    train_content_model,
)
from priceloupe.llm.saved_models import load_model, save_model
from priceloupe.llm.toxicity import score_toxicity


def assert_model_round_trips(spark, output_dir, model, predict, input_df):
    path = str(output_dir / "model")
    save_model(spark, model, path)
    assert (
        predict(input_df, load_model(spark, path)).collect()
        == predict(input_df, model).collect()
    )
    with pytest.raises(AnalysisException, match="already exists"):
        save_model(spark, model, path)


def test_toxicity_model_round_trips(spark, sample_dir, tmp_path):
    docs_df, labels_df = (
        queries.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    assert_model_round_trips(
        spark,
        tmp_path,
        queries.fit_toxicity(docs_df, labels_df),
        score_toxicity,
        docs_df,
    )


def test_license_model_round_trips(spark, sample_dir, tmp_path):
    model = train_license_model(
        labelled_paragraphs(spark, generate_notice_examples(per_family=20))
    )
    docs_df = queries.read_table(spark, sample_dir, "documents")
    assert_model_round_trips(spark, tmp_path, model, scan_licenses, docs_df)


@pytest.mark.parametrize("examples", [0, 40])
def test_content_model_round_trips(spark, sample_dir, tmp_path, examples):
    model = train_content_model(labelled_layouts(spark, examples))
    pages_df = queries.read_table(spark, sample_dir, "pages")
    assert_model_round_trips(spark, tmp_path, model, extract_main_text, pages_df)


def test_load_model_rejects_non_model_table(spark, sample_dir):
    with pytest.raises(ValueError, match="no saved model"):
        load_model(spark, f"{sample_dir}/labels.parquet")
