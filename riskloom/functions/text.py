"""Remove padding and extra quotes from strings in bank exports."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, coalesce, lit, replace

MISSING_TEXT = "nan"

# Code points with the Unicode White_Space property.
_WHITESPACE_CODE_POINTS = [
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
WHITESPACE_CHARS = "".join(map(chr, _WHITESPACE_CODE_POINTS))


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITESPACE_CHARS))


def clean_text(text: Column | str) -> Column:
    """Strip whitespace, then remove all double quotes. Null becomes the string ``nan``, so it counts as a category."""
    return coalesce(replace(strip(text), lit('"'), lit("")), lit(MISSING_TEXT))
