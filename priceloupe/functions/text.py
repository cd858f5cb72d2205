"""Missing-value handling, row fingerprints and text normalisation."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from priceloupe.schema import MISSING_TEXT


def is_blank(text: Column) -> Column:
    """Check whether the text is null or empty. Never returns null."""
    return text.isNull() | (text == "")


def null_if_missing(text: Column) -> Column:
    """Replace empty text and the missing-value placeholder with null so they never match in joins."""
    return F.when(~text.isin("", MISSING_TEXT), text)


def fingerprint(*columns: str | Column) -> Column:
    """Hash the columns to a 32-byte SHA-256 digest, a compact key for shuffles and streaming state.

    Values are serialized as a JSON array before hashing, which distinguishes null from empty
    strings and preserves column boundaries.
    """
    values = [
        F.col(column) if isinstance(column, str) else column for column in columns
    ]
    return F.unhex(
        F.sha2(F.to_json(F.array(*(value.cast("string") for value in values))), 256)
    )


def spelling_key(text: Column) -> Column:
    """Normalise a name for matching: trim and collapse spaces, apply Unicode NFC and lowercase.

    Spark has no Unicode normaliser, so this uses a pandas UDF. Apply it to distinct names only.
    """

    @F.pandas_udf("string")
    def normalize_names(names: pd.Series) -> pd.Series:
        return names.map(
            lambda name: unicodedata.normalize("NFC", name).lower(), "ignore"
        )

    return normalize_names(F.regexp_replace(F.trim(text), " +", " "))
