"""String predicates, sort keys and fingerprints. Strings are never normalised implicitly."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    encode,
    lit,
    ltrim,
    min_by,
    struct,
    translate,
    trim,
    when,
    xxhash64,
)

# Inclusive code point ranges for whitespace, excluding non-breaking spaces.
_WHITE_SPACE_RANGES = (
    (0x0009, 0x000D),
    (0x001C, 0x0020),
    (0x1680, 0x1680),
    (0x2000, 0x2006),
    (0x2008, 0x200A),
    (0x2028, 0x2029),
    (0x205F, 0x205F),
    (0x3000, 0x3000),
)
_WHITE_SPACE = "".join(
    chr(code_point)
    for first, last in _WHITE_SPACE_RANGES
    for code_point in range(first, last + 1)
)
_SPACE_AND_CONTROLS = "".join(chr(code_point) for code_point in range(0x21))

FINGERPRINT_TYPE = "STRUCT<high: BIGINT, low: BIGINT>"


def is_not_blank(text: Column | str) -> Column:
    """Return true if the string contains a non-whitespace character; false for null."""
    text = col(text) if isinstance(text, str) else text
    # Fast path: nearly all values start with visible ASCII, which is much cheaper to check.
    return text.isNotNull() & (
        text.between("!", "~") | (ltrim(text, lit(_WHITE_SPACE)) != "")
    )


def is_blank(text: Column | str) -> Column:
    """Return true for null, empty or whitespace-only strings."""
    return ~is_not_blank(text)


def or_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def blank_to_null(text: Column) -> Column:
    """Replace blank strings with null, leaving other values unchanged."""
    return when(is_not_blank(text), text)


def trim_spaces_and_controls(text: Column | str) -> Column:
    """Trim leading and trailing spaces and control characters."""
    return trim(text, lit(_SPACE_AND_CONTROLS))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def name_order(name: Column | str) -> Column:
    """Return the tie-breaking sort key for names: UTF-16 code units, to match JVM consumers.

    Spark sorts strings by code point, which orders emoji differently.
    """
    return encode(name, "UTF-16BE")


def min_name(name: Column | str) -> Column:
    """Return an aggregate expression for the group's first name by ``name_order``."""
    return min_by(name, name_order(name))


def fingerprint(*columns: Column) -> Column:
    """Return a 128-bit hash of the columns, to shuffle 16 bytes instead of the full strings.

    For a trillion distinct rows, the probability of any collision is about one in 10^15.
    """
    # Spark's hash skips nulls, so without null flags ("a", null) would collide with (null, "a").
    hash_inputs = [expr for column in columns for expr in (column.isNull(), column)]
    return struct(
        *[xxhash64(lit(half), *hash_inputs).alias(half) for half in ("high", "low")]
    )
