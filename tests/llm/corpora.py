"""Helpers for generating small synthetic corpora and loading them into DataFrames."""

import random
import string

from pyspark.sql import functions as F

# Names that the operators use internally for temporary columns.
CONFLICTING_COLUMNS = (
    "key",
    "value",
    "result",
    "row",
    "node",
    "size",
    "id",
    "line",
    "digest",
    "label",
)


def generate_vocabulary(size=3000, seed=0):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(string.ascii_lowercase, k=3 + n % 6)) for n in range(size)
    ]


WORDS = generate_vocabulary()


def generate_text(rng, num_words, vocabulary=WORDS):
    return " ".join(rng.choices(vocabulary, k=num_words))


def apply_random_edits(rng, text, num_edits):
    """Return ``text`` with random words replaced, inserted or deleted."""
    words = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = rng.choices(
            WORDS, k=rng.randint(0, 1)
        )
    return " ".join(words)


def with_conflicting_columns(df):
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def preserves_conflicting_columns(rows):
    return all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def create_documents_df(spark, rows):
    """Create a DataFrame from (id, text) pairs, with extra columns to test for name collisions."""
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "doc_id long, text string")
    )


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
