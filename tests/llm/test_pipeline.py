"""Test the pipeline end to end on a synthetic corpus with one case for each stage."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from priceloupe.llm.queries import load_default_vocabulary
from tests.llm.corpora import (
    apply_random_edits,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, toxic int",
    "benchmark": "item_id long, text string",
}


def write_dataset(spark, data_dir, **tables):
    for name, schema in SCHEMAS.items():
        df = with_conflicting_columns(
            spark.createDataFrame(tables.get(name, []), schema)
        )
        extra_columns = {"score": F.lit("mine"), "n_lines": F.lit("mine")}
        df.withColumns(extra_columns).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.fixture
def stage_schemas(monkeypatch):
    """Record the input schema of each pipeline stage."""
    schemas = []

    def wrap_stage(stage):
        return lambda spark, docs, sf_dir: schemas.append(docs.dtypes) or stage(
            spark, docs, sf_dir
        )

    stages = [(name, wrap_stage(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    return schemas


def test_applies_all_stages_and_preserves_clean_documents(
    spark, tmp_path, stage_schemas
):
    rng = random.Random(0)
    benchmark_item = generate_text(rng, 30)
    banner = "accept our cookies"
    clean_texts = {doc_id: generate_text(rng, 120) for doc_id in range(150)}
    clean_texts |= {
        150: None,
        151: "",
        152: generate_text(rng, 50_000, ["calm", "words"]),
        None: "no id",
    }
    texts = {
        doc_id: f"{banner}\n{text}" if doc_id in range(40) else text
        for doc_id, text in clean_texts.items()
    }
    # "grobnitz" is a made-up word that stands in for toxic language.
    texts |= {
        doc_id: f"{generate_text(rng, 60)} grobnitz" for doc_id in range(200, 240)
    }
    texts |= {
        300: banner,
        301: clean_texts[1],
        302: apply_random_edits(rng, clean_texts[2], 1),
    }
    texts |= {303: f"{generate_text(rng, 50)} {benchmark_item}"}
    sites = {doc_id: f"site{doc_id % 15}" for doc_id in range(400)}
    rows = [
        (doc_id, text, None, sites.get(doc_id), len(text or ""))
        for doc_id, text in texts.items()
    ]
    rows.append(rows[50])
    labels = [
        (doc_id, int(doc_id >= 200)) for doc_id in [*range(150), *range(200, 235)]
    ]
    data_dir = write_dataset(
        spark, tmp_path, documents=rows, labels=labels, benchmark=[(1, benchmark_item)]
    )

    output_rows = corpus_pipeline.run(spark, data_dir).collect()
    decoded = (
        load_default_vocabulary()
        .decode(pa.array([row.token_ids for row in output_rows]))
        .to_pylist()
    )
    assert len(output_rows) == len(clean_texts)
    assert {row.doc_id: text.decode() for row, text in zip(output_rows, decoded)} == {
        doc_id: text or "" for doc_id, text in clean_texts.items()
    }
    assert all(row.n_chars == len(text) for row, text in zip(output_rows, decoded))
    assert preserves_conflicting_columns(output_rows) and all(
        row.score == row.n_lines for row in output_rows
    )
    assert stage_schemas == stage_schemas[:1] * 5


def test_deduplicates_syndicated_articles_and_preserves_full_text(spark, tmp_path):
    rng = random.Random(1)
    banner = "accept our cookies"
    exact_article, banner_article, footer_article, edited_article = (
        "\n".join(generate_text(rng, 60) for _ in range(4)) for _ in range(4)
    )
    texts = {n: exact_article for n in range(15)}
    texts |= {100 + n: f"{banner}\n{banner_article}" for n in range(15)}
    texts |= {200 + n: f"{footer_article}\nreprint {n}" for n in range(15)}
    texts |= {
        300 + n: edited_article.replace("\n", f" edit{n}\n", 1) for n in range(15)
    }
    unique_texts = {400 + n: generate_text(rng, 5) for n in range(15)}
    texts |= {doc_id: f"{text}\n{banner}" for doc_id, text in unique_texts.items()}
    texts |= {500 + n: banner for n in range(15)}
    rows = [
        (doc_id, text, None, f"site{doc_id % 15}", len(text))
        for doc_id, text in texts.items()
    ]

    output_rows = corpus_pipeline.run(
        spark, write_dataset(spark, tmp_path, documents=rows)
    ).collect()
    decoded = (
        load_default_vocabulary()
        .decode(pa.array([row.token_ids for row in output_rows]))
        .to_pylist()
    )
    actual = sorted(
        (row.doc_id, text.decode()) for row, text in zip(output_rows, decoded)
    )
    expected_articles = {
        0: exact_article,
        100: banner_article,
        200: texts[200],
        300: texts[300],
    }
    assert actual == sorted((expected_articles | unique_texts).items())


def test_strip_boilerplate_preserves_rewritten_and_quoted_articles(spark, no_broadcast):
    rng = random.Random(2)
    lead = generate_text(rng, 20)
    body = generate_text(rng, 200)
    article = f"{lead}\n{body}"
    article_versions = {n: article for n in range(15)}
    article_versions |= {
        100 + n: f"{lead}\n{apply_random_edits(rng, body, 15)}" for n in range(30)
    }
    unrelated_texts = {200 + n: generate_text(rng, 100) for n in range(15)}
    texts = article_versions | {
        doc_id: f"{text}\n{lead}" for doc_id, text in unrelated_texts.items()
    }
    rows = [
        (doc_id, text, None, f"site{doc_id % 15}", len(text))
        for doc_id, text in texts.items()
    ]
    docs_df = spark.createDataFrame(rows, SCHEMAS["documents"])
    output_rows = corpus_pipeline.strip_boilerplate(spark, docs_df, "").collect()
    assert {
        row.doc_id: row.text for row in output_rows
    } == article_versions | unrelated_texts


def test_handles_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_dataset(spark, tmp_path)).collect() == []


def test_cli_resumes_after_stage_failure(spark, tmp_path, monkeypatch, capsys):
    calls, pending_failures = [], ["second"]

    def make_filter_stage(name, excluded_id):
        def stage(spark, docs, sf_dir):
            calls.append(name)
            if name in pending_failures:
                return docs.withColumn(
                    "text", F.raise_error(pending_failures.pop()).cast("string")
                )
            return docs.filter(F.col("doc_id") != excluded_id)

        return name, stage

    def run_cli(data_dir, output):
        corpus_pipeline.main(
            [data_dir, f"{tmp_path}/{output}", "--work-dir", f"{tmp_path}/work"]
        )
        return sorted(
            row.doc_id for row in spark.read.parquet(f"{tmp_path}/{output}").collect()
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [make_filter_stage("first", 0), make_filter_stage("second", 1)],
    )
    rows = [(doc_id, "text", None, None, 4) for doc_id in range(3)]
    data_dir = write_dataset(spark, tmp_path / "data", documents=rows)
    with pytest.raises(Exception, match="second"):
        run_cli(data_dir, "out")
    assert run_cli(data_dir, "out") == run_cli(data_dir, "again") == [2]
    assert calls == ["first", "second", "second"]
    assert (
        "first: 2 documents kept\nsecond: 1 documents kept" in capsys.readouterr().out
    )
    assert run_cli(write_dataset(spark, tmp_path / "other"), "empty") == []
