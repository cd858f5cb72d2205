"""Parse, classify and format prices."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from priceloupe.functions.text import is_blank
from priceloupe.schema import PRICE_ON_REQUEST

# Fast path: most prices are whole dollars, which parse twice as fast as integers.
_WHOLE_DOLLARS = r"\A\$\d[\d,]{0,14}+\z"

# A cast alone would also accept "12d", "0x1p3" and "NaN", and has exception overhead per failure.
_DECIMAL_NUMBER = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"


def parse_price(text: Column, on_request: str = PRICE_ON_REQUEST) -> Column:
    """Parse a dollar amount such as ``$12,500`` into a double.

    Returns 0 for a price on request. Returns null for null input or anything that is not a finite
    decimal after stripping dollar signs and commas. Never raises, regardless of ANSI mode.
    """
    stripped = F.replace(F.replace(text, F.lit("$")), F.lit(","))
    number = stripped.try_cast("double")
    is_valid = stripped.rlike(_DECIMAL_NUMBER) & (F.abs(number) < math.inf)
    return (
        F.when(text == on_request, 0.0).when(
            text.rlike(_WHOLE_DOLLARS), stripped.try_cast("long").cast("double")
        )
        # Adding zero turns -0.0 into 0.0, which would otherwise be printed with its sign.
        .when(is_valid, number + 0.0)
    )


def nonzero_price(price: Column) -> Column:
    """Return the price, or null if it is zero or null."""
    return F.when(price != 0, price)


def classify_price(text: Column, price: Column) -> Column:
    """Return a price's data quality status, based on its raw text and parsed value."""
    return (
        F.when(is_blank(text), "missing")
        .when(text == PRICE_ON_REQUEST, "on_request")
        .when(price.isNull(), "unreadable")
        .when(price == 0, "zero")
        .when(price < 0, "negative")
        .otherwise("positive")
    )


def format_price(price: Column) -> Column:
    """Format a price with thousands separators and two decimals, rounding half to even."""
    return F.format_number(price, 2)
