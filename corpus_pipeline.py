"""Filter, deduplicate, decontaminate and tokenize a corpus of raw documents.

Each stage takes the Spark session, the previous stage's output and the dataset directory. Its
result is materialized before the next stage starts, so losing an executor recomputes at most one
stage. With ``--work-dir`` the same holds if the whole application fails.
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from priceloupe.llm.bpe import encode_texts
from priceloupe.llm.decontamination import find_benchmark_overlaps, drop_contaminated
from priceloupe.llm.jaccard import SimilarityConfig, drop_near_duplicates
from priceloupe.llm.line_dedup import remove_boilerplate_lines
from priceloupe.llm.queries import (
    TOXICITY_THRESHOLD,
    load_default_vocabulary,
    fit_toxicity,
    read_table,
)
from priceloupe.llm.support.resuming import resume_stages
from priceloupe.llm.support.steps import unique_column_name
from priceloupe.llm.toxicity import score_toxicity
from priceloupe.storage import (
    create_session_folder,
    temporary_results,
    write_and_reopen,
)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the dataset's labels.

    Null and empty texts are scored like text with no known n-grams. If there are no labels, all
    documents are kept.
    """
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    score_col = unique_column_name(docs, "score")
    return (
        score_toxicity(docs, model, output=score_col)
        .filter(F.col(score_col) < TOXICITY_THRESHOLD)
        .drop(score_col)
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more sources, and drop documents left blank as a result.

    Duplicate documents count once, so they keep their lines and the next stage deduplicates them.
    ``n_chars`` is recomputed for modified texts. Texts that were already null or blank are kept.
    """
    packed_df = docs.select("doc_id", "text", "source", F.struct("*").alias("row"))
    is_modified = F.col("n_lines_removed") > 0
    cleaned_df = remove_boilerplate_lines(packed_df, spare_copies=True)
    cleaned_df = cleaned_df.filter(~is_modified | F.col("text").rlike(r"\S"))
    n_chars = F.when(is_modified, F.length("text")).otherwise(F.col("row.n_chars"))
    updated_row = (
        F.col("row").withField("text", F.col("text")).withField("n_chars", n_chars)
    )
    return cleaned_df.select(updated_row.alias("row")).select("row.*")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicate documents, keeping the lowest id in each group.

    Uses a Jaccard similarity threshold of 0.8 on five-word shingles. Texts with no words never
    match and are kept; duplicate rows are kept once.
    """
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing at least half of a benchmark item. Keep null and empty texts."""
    return drop_contaminated(
        docs, find_benchmark_overlaps(docs, read_table(spark, sf_dir, "benchmark"))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``. Null text produces no tokens."""
    return encode_texts(docs, load_default_vocabulary()).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", strip_boilerplate),
    ("jaccard_join", drop_copies),
    ("decontamination", drop_benchmark_leaks),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the dataset's documents. Extra columns pass through every stage."""
    docs = read_table(spark, sf_dir, "documents")
    previous_folder = None
    for name, stage in STAGES:
        stage_folder = create_session_folder(spark, name)
        with temporary_results(spark):
            docs = write_and_reopen(stage(spark, docs, sf_dir), stage_folder)
        if previous_folder:
            previous_folder.remove()
        previous_folder = stage_folder
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the pipeline."""
    parser = ArgumentParser(description=__doc__)
    parser.add_argument("data_dir", help="folder with the dataset's Parquet tables")
    parser.add_argument("output", help="new folder for the encoded documents")
    parser.add_argument(
        "--work-dir", help="keep each stage's result here, and reuse those there"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.builder.getOrCreate()
    if args.work_dir:
        docs = read_table(spark, args.data_dir, "documents")
        for name, result_df in resume_stages(
            STAGES, docs, args.data_dir, args.work_dir
        ):
            print(f"{name}: {result_df.count()} documents kept")
    else:
        result_df = run(spark, args.data_dir)
    result_df.write.parquet(args.output)


if __name__ == "__main__":
    main()
