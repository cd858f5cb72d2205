"""Column expressions for parsing raw CSV text.

Spark's CSV reader silently pads short records and truncates long ones. Validation and repair
need the original records, so they parse the text with these expressions instead. All regex
quantifiers are possessive to avoid backtracking and recursion on long fields.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_FIELD = r'"(?:[^"]++|"")*+"'
_BACKSLASH_ESCAPED_FIELD = r'"(?:[^"\\]++|\\["\\])*+"'
_UNQUOTED_FIELD = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD_OF_RECORD = f"((?:{_QUOTED_FIELD})?+[^,]*+),"
_VALID_FIELD = f'(?:{_QUOTED_FIELD}|(?!"){_UNQUOTED_FIELD})'


def split_records(content: Column) -> Column:
    """Split file content into records, dropping LF or CRLF terminators and empty lines."""
    return _extract_records(content, _QUOTED_FIELD)


def split_backslash_escaped_records(content: Column) -> Column:
    """Like :func:`split_records`, for files that use backslash escapes in quoted fields."""
    return _extract_records(content, f'{_BACKSLASH_ESCAPED_FIELD}(?!")|{_QUOTED_FIELD}')


def uses_backslash_escapes(content: Column) -> Column:
    """Detect whether a file's quoted fields use backslash escapes instead of doubled quotes.

    Picks the escape style that leaves fewer quotes outside well-formed fields. Ties resolve to
    backslash escaping, since unescaped text rarely has all its backslashes in pairs.
    """

    def count_unmatched_quotes(quoted_pattern: str) -> Column:
        return F.regexp_count(
            F.regexp_replace(content, _whole_field_pattern(quoted_pattern), ""),
            F.lit('"'),
        )

    return content.rlike(r'\\["\\]') & (
        count_unmatched_quotes(_BACKSLASH_ESCAPED_FIELD)
        <= count_unmatched_quotes(_QUOTED_FIELD)
    )


def convert_backslash_escapes(record: Column) -> Column:
    """Convert backslash escapes to standard CSV escaping. Unquoted fields are unchanged."""

    def convert_token(token: Column) -> Column:
        converted = F.regexp_replace(token, r'\\(?:(\\)|("))', "$1$2$2")
        return F.when(token.startswith('"'), converted).otherwise(token)

    tokens = F.regexp_extract_all(
        record, F.lit(f'{_whole_field_pattern(_BACKSLASH_ESCAPED_FIELD)}|[^"]++|"'), 0
    )
    return F.array_join(F.transform(tokens, convert_token), "")


def split_fields(record: Column) -> Column:
    """Split a record into fields and unquote them, preserving empty and trailing fields."""
    fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_FIELD_OF_RECORD), 1
    )
    return F.transform(fields, _unquote)


def first_field(record: Column) -> Column:
    """Return the first field as :func:`split_fields` would, without parsing the rest."""
    return _unquote(F.regexp_extract(F.concat(record, F.lit(",")), _FIELD_OF_RECORD, 1))


def has_field_count(record: Column, expected_count: int) -> Column:
    """Check whether :func:`split_fields` would return exactly ``expected_count`` fields."""
    return F.concat(record, F.lit(",")).rlike(
        rf"\A(?:{_FIELD_OF_RECORD}){{{expected_count}}}+\z"
    )


def has_valid_quoting(record: Column) -> Column:
    """Return false if a quoted field is unterminated or has text after its closing quote."""
    return record.rlike(rf"\A{_VALID_FIELD}(?:,{_VALID_FIELD})*+\z")


def parse_id(field: Column) -> Column:
    """Parse a 64-bit integer with an optional sign, returning null for any other text."""
    return F.when(field.rlike(r"\A[+-]?\d++\z"), field.try_cast("long"))


def _extract_records(content: Column, quoted_pattern: str) -> Column:
    field_pattern = f"(?:{quoted_pattern})?+{_UNQUOTED_FIELD}"
    record_pattern = rf"({field_pattern}(?:,{field_pattern})*+)(?:\r?\n|\z)"
    return F.array_remove(F.regexp_extract_all(content, F.lit(record_pattern), 1), "")


def _whole_field_pattern(pattern: str) -> str:
    return rf"(?<![^,\n]){pattern}(?=,|\r?\n|\z)"


def _unquote(field: Column) -> Column:
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.like('"%"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
