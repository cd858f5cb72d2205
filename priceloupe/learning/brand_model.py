"""Decision list classifier that predicts a listing's brand from its title, model and reference.

Each token, such as a title word or the model name, maps to the brand it co-occurs with most often.
A rule's confidence grows with its precision and frequency. A listing is assigned the brand of its
highest-confidence rule (Yarowsky, 1994), so a brand name outweighs any number of generic words like
"steel". The model is a table with one row per token. Training and inference use aggregations and
joins, so they scale to any number of tokens and brands.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from priceloupe.functions.text import null_if_missing
from priceloupe.learning.holdout import assign_split, is_held_out
from priceloupe.operators.lookup import Lookup
from priceloupe.storage import WorkFolder, materialize

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]++"

# Added to every listing, so it acts as a fallback rule for the most frequent brand.
_WILDCARD_TOKEN = "*"

# Pseudocount of errors added to each token, which lowers the confidence of rare tokens.
_SMOOTHING_COUNT = 1.0

# Scales a brand's 64-bit hash to a tiny offset for deterministic tie-breaking.
_TIE_BREAK_EPSILON = 1e-25


@dataclass(frozen=True)
class BrandModel:
    """A fitted brand classifier.

    Tokens and brands are stored as hashes: keys have a fixed size, and Spark can use hash
    aggregation for numbers, whereas strings would require sort aggregation.

    Attributes:
        rules: Maps each token hash (``clue``) to a brand hash (``candidate``) and a confidence
            score (``reliability``).
        spellings: Maps each ``candidate`` to its brand name (``predicted_brand``).
    """

    rules: Lookup
    spellings: Lookup

    @classmethod
    def fit(cls, listings: DataFrame, work_dir: WorkFolder | None = None) -> BrandModel:
        """Fit on the raw listings that have a brand, storing the model tables in ``work_dir``."""
        labelled_df = listings.filter(null_if_missing(F.col("brand")).isNotNull())
        labelled_df = labelled_df.withColumn("candidate", F.xxhash64("brand"))
        spellings = labelled_df.select(
            "candidate", F.col("brand").alias("predicted_brand")
        ).distinct()
        rules = Lookup(_learn_rules(labelled_df), ["clue"], work_dir)
        return cls(rules, Lookup(spellings, ["candidate"], work_dir))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BrandModel:
        """Load a model written by :meth:`save`."""
        rules, spellings = (
            spark.read.parquet(f"{path}/{name}") for name in ("rules", "spellings")
        )
        return cls(Lookup(rules, ["clue"]), Lookup(spellings, ["candidate"]))

    def save(self, path: str) -> None:
        """Write the model to a new directory as Parquet tables."""
        self.rules.table.write.parquet(f"{path}/rules")
        self.spellings.table.write.parquet(f"{path}/spellings")

    def predict(
        self, listings: DataFrame, key_columns: Sequence[str] = ("id",)
    ) -> DataFrame:
        """Return ``key_columns``, which must identify a raw listing, and ``predicted_brand``."""
        tokens_df = listings.select(
            *key_columns, F.explode(_extract_tokens()).alias("clue")
        )
        predictions_df = (
            self.rules.join(tokens_df.withColumn("clue", F.xxhash64("clue")), "left")
            .groupBy(*key_columns)
            .agg(_best_candidate_by("reliability"))
        )
        return self.spellings.join(predictions_df, "left").select(
            *key_columns, "predicted_brand"
        )


def predict_brands(listings: DataFrame, save_to: str | None = None) -> DataFrame:
    """Fit on the ``train`` split and return a ``predicted_brand`` for every listing.

    ``role`` is ``train``, ``test`` or ``unlabelled``. ``brand`` is passed through for
    :func:`evaluate_brands`. The model is saved only if a ``save_to`` directory is given.
    """
    split_df = listings.withColumn(
        "role", assign_split(null_if_missing(F.col("brand")), "unlabelled")
    )
    with WorkFolder(listings.sparkSession, "brand-model") as work_dir:
        model = BrandModel.fit(listings.filter(~is_held_out()), work_dir)
        if save_to:
            model.save(save_to)
        return materialize(model.predict(split_df, ["id", "role", "brand"]))


def evaluate_brands(predictions_df: DataFrame) -> DataFrame:
    """Return one row with the test set size and exact-match accuracy."""
    is_correct = (F.col("predicted_brand").eqNullSafe(F.col("brand"))).cast("double")
    return predictions_df.filter(F.col("role") == "test").agg(
        F.count("*").alias("test_count"), F.avg(is_correct).alias("accuracy")
    )


def _extract_tokens() -> Column:
    """Return title and model words, the wildcard, and the full model and reference (nullable)."""
    words = F.regexp_extract_all(
        F.lower(F.concat_ws(" ", "name", "model")), F.lit(_WORD_PATTERN), 0
    )
    field_tokens = (
        F.concat(F.lit(f"{name}="), null_if_missing(F.col(name)))
        for name in ("model", "ref")
    )
    return F.concat(words, F.array(F.lit(_WILDCARD_TOKEN), *field_tokens))


def _learn_rules(labelled_df: DataFrame) -> DataFrame:
    confidence = F.max("count") / (F.sum("count") + _SMOOTHING_COUNT)
    return (
        labelled_df.select(
            F.explode(F.array_distinct(_extract_tokens())).alias("word"), "candidate"
        )
        .dropna(subset="word")
        .groupBy(F.xxhash64("word").alias("clue"), "candidate")
        .count()
        .groupBy("clue")
        .agg(_best_candidate_by("count"), confidence.alias("reliability"))
    )


def _best_candidate_by(score_column: str) -> Column:
    return F.max_by(
        "candidate", F.col(score_column) + F.col("candidate") * _TIE_BREAK_EPSILON
    ).alias("candidate")
