"""Queries that apply each corpus operator to a full dataset.

A dataset is a directory containing ``documents``, ``labels``, ``benchmark``, ``pages`` and
``embeddings``, each as ``<table>.parquet``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from priceloupe.llm.bpe import Vocabulary, encode_and_decode
from priceloupe.llm.decontamination import find_benchmark_overlaps, flag_contaminated
from priceloupe.llm.jaccard import SimilarityConfig, find_near_duplicate_groups
from priceloupe.llm.license_notices import generate_notice_examples
from priceloupe.llm.licenses import (
    labelled_paragraphs,
    scan_licenses,
    train_license_model,
)
from priceloupe.llm.line_dedup import remove_boilerplate_lines
from priceloupe.llm.main_text import (
    extract_main_text,
    labelled_layouts,
    train_content_model,
)
from priceloupe.llm.neighbours import nearest_neighbours
from priceloupe.llm.substring_dedup import remove_repeated_passages
from priceloupe.llm.support.steps import encode_utf8
from priceloupe.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from priceloupe.llm.warc import page_of, read_archives, write_archives
from priceloupe.sources.dataset import repartition_for_parallelism
from priceloupe.storage import create_session_folder

TOXICITY_THRESHOLD = 0.3


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from the dataset directory."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def read_repartitioned(
    spark: SparkSession, data_dir: str, table: str, partition_key: str
) -> DataFrame:
    """Read a table for CPU-heavy work, repartitioning if it has too few files to use all cores."""
    return repartition_for_parallelism(
        read_table(spark, data_dir, table), partition_key
    )


def load_default_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the 50,000-token byte-level vocabulary. The directory defaults to ``TOKENIZER_DIR``."""
    return Vocabulary.load(
        f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"
    )


def is_held_out() -> Column:
    """Return a predicate for the deterministic 25% holdout set, which is excluded from training."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def fit_toxicity(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train the toxicity model on the labelled documents that are not held out."""
    return train_toxicity_model(documents, labels.filter(~is_held_out()))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each vector whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors.filter(F.col("vec_id") % 20 == 0), vectors, k=20)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licence families declared in each document, with the matching paragraphs."""
    model = train_license_model(labelled_paragraphs(spark, generate_notice_examples()))
    scanned = scan_licenses(read_table(spark, data_dir, "documents"), model)
    return scanned.select("doc_id", "license", "licenses", "findings")


def boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more sources from each document."""
    cleaned = remove_boilerplate_lines(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_lines_removed", "text")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, dropping menus, adverts, comments and other boilerplate."""
    model = train_content_model(labelled_layouts(spark))
    pages = extract_main_text(
        read_repartitioned(spark, data_dir, "pages", "page_id"), model
    )
    n_chars = F.length("text").cast("long").alias("n_chars")
    return pages.select(
        "page_id", "url", "text", n_chars, "n_blocks_kept", "confidence"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item, and identify the item."""
    documents = read_repartitioned(spark, data_dir, "documents", "doc_id")
    overlaps = find_benchmark_overlaps(
        documents, read_table(spark, data_dir, "benchmark")
    )
    return flag_contaminated(documents, overlaps)


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents linked by Jaccard similarity >= 0.9 on three-word shingles."""
    documents = read_repartitioned(spark, data_dir, "documents", "doc_id")
    return find_near_duplicate_groups(
        documents, SimilarityConfig(shingle_words=3, threshold=0.9)
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    documents = read_repartitioned(spark, data_dir, "documents", "doc_id")
    return encode_and_decode(documents, load_default_vocabulary()).select(
        "doc_id",
        "n_tokens",
        F.sha2("packed", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and return each record's metadata."""
    archive_dir = create_session_folder(spark, "warc").path
    write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    return read_archives(spark, archive_dir, payloads=False).select(
        page_of("record_id").cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        page_of("refers_to").cast("long").alias("refers_to"),
        "error",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity using a model trained without the held-out labels."""
    documents = read_repartitioned(spark, data_dir, "documents", "doc_id")
    model = fit_toxicity(documents, read_table(spark, data_dir, "labels"))
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    scored = score_toxicity(documents, model)
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 200-byte substrings; return per-document counts and the output's digest."""
    documents = read_repartitioned(spark, data_dir, "documents", "doc_id")
    cleaned = remove_repeated_passages(documents, min_length=200)
    n_bytes = F.length(encode_utf8("text")).cast("long")
    return cleaned.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
