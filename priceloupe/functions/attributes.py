"""Parse numeric values from free-text listing attributes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_YEAR_PATTERN = r"(?<!\d)(?:18|19|20)\d\d(?!\d)"
_SIZE_PATTERN = r'(?i)(\d+(?:[.,]\d+)?) *(cm|")?'
_MILLIMETRES_PER_CM = 10.0
_MILLIMETRES_PER_INCH = 25.4


def production_year(text: Column) -> Column:
    """Extract the first year from 1800 to 2099: ``ca. 2019`` gives 2019, ``20190`` gives null."""
    return F.regexp_substr(text, F.lit(_YEAR_PATTERN)).cast("int")


def size_mm(text: Column) -> Column:
    """Extract the first number in a case size and convert it to millimetres.

    For example, ``38,5 mm`` gives 38.5 and ``4 cm`` gives 40.
    """
    number_text = F.regexp_extract(text, _SIZE_PATTERN, 1)
    unit = F.regexp_extract(text, _SIZE_PATTERN, 2)
    number = F.replace(F.nullif(number_text, F.lit("")), F.lit(","), F.lit(".")).cast(
        "double"
    )
    return number * (
        F.when(unit == "", 1.0)
        .when(unit == '"', _MILLIMETRES_PER_INCH)
        .otherwise(_MILLIMETRES_PER_CM)
    )
