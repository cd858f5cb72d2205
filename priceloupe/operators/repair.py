"""Realign the columns of CSV records with missing or incorrectly escaped quotes.

An unquoted value is split at its commas, which shifts all later fields to the right:
``$62,500`` is parsed as price ``$62`` and brand ``500``. Repairs run from left to right, and each
merges fragments only if they look like a single value of that column.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from priceloupe.functions.csv_text import (
    has_valid_quoting,
    split_fields,
    convert_backslash_escapes,
)
from priceloupe.operators.cleaning import with_price
from priceloupe.operators.fence import with_pushdown_barrier
from priceloupe.operators.validation import (
    FIELD_COUNT,
    inspect_records,
    listing_columns,
    schema_error,
)
from priceloupe.schema import LISTING_COLUMNS, PRICE_ON_REQUEST

_PRICE_START_PATTERN = rf"(?i)\A\s*(?:-?[$€£]\s*\d|{PRICE_ON_REQUEST})"
_TITLE_CONTINUATION_PATTERN = r"(?i)\A(?: \p{L}|\d{1,2} ?[cm]m\b)"
_PRICE_PREFIX_PATTERN = r"\A\s*-?[$€£]?\s*\d{1,3}\z"
_THOUSANDS_PATTERN = r"\A\d{3}(?:\.\d+)?[$€£]?(?:\s*\+.*)?\h*\z"
_DOTTED_THOUSANDS_PATTERN = r"\A\s*-?[$€£]?\s*\d{1,3}(?:\.\d{3})++\z"
_CENTS_PATTERN = r"\A\d\d\z"
_SIZE_PREFIX_PATTERN = r"\d\z"
_SIZE_DECIMALS_PATTERN = r"(?i)\A\d{1,2} ?[cm]m\z"


def repair_files(files: DataFrame) -> DataFrame:
    """Apply :func:`repair_records` to whole files, detecting each file's quote escape style.

    The style is detected before a file is split into records. Otherwise a field that ends in an
    escaped quote, like a size in inches, would be unterminated and consume the records after it.
    """
    return repair_records(inspect_records(files, detect_escapes=True))


def repair_records(records: DataFrame) -> DataFrame:
    """Convert every inspected record to a listing with a parsed price, repairing it if possible.

    ``repairs`` lists the repairs applied. ``status`` is ``sound``, ``repaired``, or the remaining
    validation error. A correctly quoted record with the expected field count is never changed.
    """
    repaired_df = _reparse_backslash_escapes(records)
    repaired_df = _merge_split_fields(repaired_df, "name", _count_title_fragments)
    repaired_df = _merge_split_fields(repaired_df, "price", _count_price_fragments)
    repaired_df = _merge_split_fields(repaired_df, "brand", _count_name_fragments)
    repaired_df = _merge_split_fields(repaired_df, "model", _count_name_fragments)
    repaired_df = _merge_split_fields(repaired_df, "size", _count_size_fragments)
    status = F.coalesce(
        F.when(F.col("reason") == "repeated_header", F.col("reason")),
        schema_error(F.col("fields")),
        F.when(F.size("repairs") > 0, "repaired").otherwise("sound"),
    )
    return with_price(
        with_pushdown_barrier(repaired_df, "fields", "repairs").select(
            "file_id",
            "record_no",
            status.alias("status"),
            F.nullif(F.array_join("repairs", ","), F.lit("")).alias("repairs"),
            *listing_columns(F.col("fields")),
        )
    )


def _reparse_backslash_escapes(records: DataFrame) -> DataFrame:
    """Reparse a record if its file uses backslash escapes or its quoting is only valid that way."""
    record = F.col("record")
    requoted = convert_backslash_escapes(record)
    is_escaped = F.col("backslashed") | (
        ~has_valid_quoting(record) & has_valid_quoting(requoted)
    )
    needs_reparse = record.contains("\\") & is_escaped & (requoted != record)
    return records.withColumn("applies", needs_reparse).withColumns(
        {
            "fields": F.when(F.col("applies"), split_fields(requoted)).otherwise(
                F.col("fields")
            ),
            "repairs": F.array_compact(
                F.array(F.when(F.col("applies"), "unescaped_quotes"))
            ),
        }
    )


def _merge_split_fields(
    records: DataFrame, column: str, count_fragments: Callable[[Column, Column], Column]
) -> DataFrame:
    """Merge a column's field with the number of following fields given by ``count_fragments``.

    ``count_fragments`` receives the field and those after it, limited to the excess field count.
    """
    fields = F.col("fields")
    fragment_count = F.col("pieces")
    position = LISTING_COLUMNS.index(column) + 1
    excess = F.size(fields) - FIELD_COUNT
    count_expr = count_fragments(
        F.get(fields, position - 1), F.slice(fields, position + 1, excess)
    )
    merged_fields = F.concat(
        F.slice(fields, 1, position - 1),
        F.array(F.array_join(F.slice(fields, position, fragment_count + 1), ",")),
        F.slice(fields, fragment_count + position + 1, F.size(fields)),
    )
    updated_repairs = F.array_append("repairs", f"rejoined_{column}")
    return records.withColumn(
        "pieces", F.when(excess > 0, count_expr.cast("int"))
    ).withColumns(
        {
            "fields": F.when(fragment_count > 0, merged_fields).otherwise(fields),
            "repairs": F.when(fragment_count > 0, updated_repairs).otherwise(
                F.col("repairs")
            ),
        }
    )


def _count_title_fragments(title: Column, following: Column) -> Column:
    """Count the fields before the first price-like one, searching up to the excess field count.

    If the price is missing or has no currency sign, count the fields that look like a
    continuation of the title instead.
    """
    candidates = F.slice(
        "fields", LISTING_COLUMNS.index("price") + 1, F.size(following) + 1
    )
    starts_price = F.transform(
        candidates, lambda field: field.rlike(_PRICE_START_PATTERN)
    )
    price_offset = F.nullif(F.array_position(starts_price, True), F.lit(0)) - 1
    return F.coalesce(
        price_offset,
        F.when(
            title != "", _count_leading_matches(following, _TITLE_CONTINUATION_PATTERN)
        ),
    )


def _count_price_fragments(price: Column, following: Column) -> Column:
    """Count thousands groups after a prefix like ``$62``, or the cents field after ``12.500``."""
    has_cents = price.rlike(_DOTTED_THOUSANDS_PATTERN) & F.get(following, 0).rlike(
        _CENTS_PATTERN
    )
    return F.when(
        price.rlike(_PRICE_PREFIX_PATTERN),
        _count_leading_matches(following, _THOUSANDS_PATTERN),
    ).when(has_cents, 1)


def _count_name_fragments(name: Column, following: Column) -> Column:
    """Count consecutive fields with a leading space, which indicates a comma inside the value."""
    return F.when(name != "", _count_leading_matches(following, r"\A \S"))


def _count_size_fragments(size: Column, following: Column) -> Column:
    """Return 1 if the size was split at a decimal comma, as in ``38,5 mm``, otherwise null."""
    return F.when(
        size.rlike(_SIZE_PREFIX_PATTERN)
        & F.get(following, 0).rlike(_SIZE_DECIMALS_PATTERN),
        1,
    )


def _count_leading_matches(fields: Column, pattern: str) -> Column:
    """Count the consecutive fields at the start of the array that match the pattern."""
    matches = F.transform(fields, lambda field: field.rlike(pattern))
    return F.array_position(F.array_append(matches, False), False) - 1
