"""Validate raw CSV records to catch errors that a permissive read would hide."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from priceloupe.functions.csv_text import (
    uses_backslash_escapes,
    first_field,
    has_field_count,
    parse_id,
    split_backslash_escaped_records,
    split_fields,
    split_records,
)
from priceloupe.schema import LISTING_COLUMNS, TEXT_COLUMNS

FIELD_COUNT = len(LISTING_COLUMNS)

_RECORDS_PER_SHUFFLE_GROUP = 1000


def inspect_records(files: DataFrame, detect_escapes: bool = False) -> DataFrame:
    """Parse and validate files (``file_id``, ``content``), one row per record after the header.

    ``record_no`` is 1-based within the file, ``record`` is the raw text and ``fields`` its parsed
    values. ``reason`` is the first validation error, or null for a valid record. Records are
    repartitioned in groups before their fields are split, so that a large file spans several tasks.

    With ``detect_escapes``, a file that escapes its quotes with backslashes is split into records
    accordingly, and they are flagged ``backslashed``. Unescaping is left to the repair step.
    """
    shuffle_group = F.floor(F.col("record_no") / _RECORDS_PER_SHUFFLE_GROUP)
    fields = F.col("fields")
    is_header = _digest(fields) == F.col("header")
    return (
        _split_numbered_records(files, detect_escapes)
        .repartition("file_id", shuffle_group)
        .withColumn("fields", split_fields(F.col("record")))
        .withColumn(
            "reason",
            F.when(is_header, "repeated_header").otherwise(schema_error(fields)),
        )
        .drop("header")
    )


def schema_error(fields: Column) -> Column:
    """Return the schema error for the fields, or null if valid. Price text is not validated."""
    return (
        F.when(F.size(fields) < FIELD_COUNT, "too_few_fields")
        .when(F.size(fields) > FIELD_COUNT, "too_many_fields")
        .when(parse_id(F.get(fields, 0)).isNull(), "bad_id")
    )


def parse_valid_id(record: Column) -> Column:
    """Return the id of an unsplit record, or null if its fields have a :func:`schema_error`."""
    # Wrap the field in an array so it is extracted only once, however often it is referenced.
    ids = F.transform(F.array(first_field(record)), parse_id)
    return F.when(has_field_count(record, FIELD_COUNT), F.get(ids, 0))


def listing_columns(fields: Column) -> list[Column]:
    """Map fields to the listing columns by position; empty and missing fields become null."""
    text_cols = [
        F.nullif(F.get(fields, position), F.lit("")).alias(name)
        for position, name in enumerate(TEXT_COLUMNS, start=1)
    ]
    return [parse_id(F.get(fields, 0)).alias("id"), *text_cols]


def get_valid_listings(records: DataFrame) -> DataFrame:
    """Return the inspected records that passed validation, as listings."""
    return records.filter(F.col("reason").isNull()).select(
        *listing_columns(F.col("fields"))
    )


def get_invalid_records(records: DataFrame) -> DataFrame:
    """Return the records that failed validation, with their location, error and all fields."""
    return records.filter(F.col("reason").isNotNull()).select(
        "file_id",
        "record_no",
        "reason",
        F.size("fields").alias("field_count"),
        F.nullif(F.get("fields", 0), F.lit("")).alias("id_text"),
        "fields",
    )


def _split_numbered_records(files: DataFrame, detect_escapes: bool) -> DataFrame:
    """Explode files into one row per ``record``, with its ``record_no`` and ``header`` digest."""
    content = F.col("content")
    file_cols = ("file_id", "backslashed", "header")
    is_backslash_escaped = (
        uses_backslash_escapes(content) if detect_escapes else F.lit(False)
    )
    records = F.when(F.col("backslashed"), split_backslash_escaped_records(content))
    return (
        files.select("file_id", content, is_backslash_escaped.alias("backslashed"))
        .withColumn("records", records.otherwise(split_records(content)))
        .withColumn("header", _digest(split_fields(F.get("records", 0))))
        .select(*file_cols, F.posexplode_outer("records").alias("place", "record"))
        .filter(F.col("place") > 0)
        .select(*file_cols, F.col("place").cast("long").alias("record_no"), "record")
    )


def _digest(fields: Column) -> Column:
    return F.sha2(F.to_json(fields), 256)
