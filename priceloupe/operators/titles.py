"""Fill a listing's missing model and reference from its title.

Titles are tokenized on spaces, and each n-gram with the same word count as one of the brand's
known names is joined against those names. This avoids comparing each title with every name.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from priceloupe.functions.text import null_if_missing
from priceloupe.operators.lookup import Lookup

_FIELDS = ("model", "ref")


def recover_from_titles(listings: DataFrame) -> DataFrame:
    """Return each ``id`` with its model and reference, and their source: stated, title or none.

    A value that is null, empty, ``N/A`` or ``-`` is replaced by a known value for the same brand
    that appears in the title as whole space-delimited tokens, ignoring ASCII case. The longest
    match is chosen, with ties broken by spelling frequency and then by code point order.
    """
    text_cols = [
        _nullify_placeholders(name).alias(name) for name in ("name", "brand", *_FIELDS)
    ]
    df = listings.select("id", *text_cols)
    values = df.dropna(subset="brand").unpivot(
        ["id", "name", "brand"], _FIELDS, "field", "value"
    )
    matches = _match_title_phrases(
        values.filter("value IS NULL AND name IS NOT NULL"), _build_name_lookup(values)
    )
    aggs = (
        F.min(F.when(F.col("field") == name, F.col("choice")))["value"]
        for name in _FIELDS
    )
    best_matches = (
        matches.groupBy("id")
        .agg(*aggs)
        .toDF("id", *(f"{name}_found" for name in _FIELDS))
    )

    columns = []
    for name in _FIELDS:
        source = F.when(F.col(name).isNotNull(), "stated")
        source = source.when(F.col(f"{name}_found").isNotNull(), "title").otherwise(
            "none"
        )
        columns += [
            F.coalesce(name, f"{name}_found").alias(name),
            source.alias(f"{name}_source"),
        ]
    return df.join(best_matches, "id", "left").select("id", *columns)


def _nullify_placeholders(column: str) -> Column:
    return F.nullif(null_if_missing(F.col(column)), F.lit("-"))


def _ascii_lower(column: str) -> Column:
    return F.translate(column, ascii_uppercase, ascii_lowercase)


def _build_name_lookup(values: DataFrame) -> Lookup:
    """Map each brand, field and lowercased ``phrase`` to its best spelling (lowest ``choice``)."""
    spellings = values.dropna(subset="value").groupBy("brand", "field", "value").count()
    sort_key = F.expr("struct(-length(value) AS shortness, -count AS rarity, value)")
    phrases = spellings.groupBy("brand", "field", _ascii_lower("value").alias("phrase"))
    return Lookup(
        phrases.agg(F.min(sort_key).alias("choice")), ["brand", "field", "phrase"]
    )


def _match_title_phrases(missing_df: DataFrame, name_lookup: Lookup) -> DataFrame:
    lengths = F.collect_set(F.size(F.split("phrase", " "))).alias("lengths")
    length_lookup = Lookup(
        name_lookup.table.groupBy("brand", "field").agg(lengths), ["brand", "field"]
    )
    ngrams = (
        length_lookup.join(missing_df)
        .withColumn("words", F.split(_ascii_lower("name"), " "))
        .withColumn("length", F.explode("lengths"))
        .filter("length <= size(words)")
        .withColumn("start", F.expr("explode(sequence(1, size(words) - length + 1))"))
        .withColumn("phrase", F.array_join(F.slice("words", "start", "length"), " "))
    )
    return name_lookup.join(ngrams.select("id", *name_lookup.keys))
