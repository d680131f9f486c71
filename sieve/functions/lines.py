"""Column expressions that turn a raw capture line into label and features.

A line is ``<number>,...,<number>,<class token>``. The rules, in order:

- trailing commas are removed, then the line is split on commas;
- the last token is the class token, kept exactly as written;
- every other token is a feature; after trimming characters at or below
  U+0020 it must be a finite decimal number (optional sign, digits with an
  optional point or a point then digits, optional exponent).

All expressions are native Spark SQL with generated code, so a line is split and
checked once, inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters at or below U+0020: what Java's String.trim removes.
WS_CLASS = r"[\x00-\x20]"
# A finite-looking decimal number: sign, digits, point, exponent.
DECIMAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
# Non-finite spellings the parser recognises as numbers (and then rejects).
NON_FINITE = r"[+-]?(?i:nan|inf|infinity)"

DEFAULT_ZERO_CLASS = "anomaly"
DEFAULT_WIDTH = 41

REASONS = ("blank", "width", "not_numeric", "not_finite")


_WS_CHARS = "".join(chr(i) for i in range(0x21))


def trim_ws(c: Column) -> Column:
    """Trim characters at or below U+0020 from both ends."""
    return F.btrim(c, F.lit(_WS_CHARS))


def is_blank(value: Column) -> Column:
    return trim_ws(value) == F.lit("")


def strip_trailing_commas(value: Column) -> Column:
    return F.rtrim(value, F.lit(","))


def tokens(value: Column) -> Column:
    """All comma-separated tokens after removing trailing commas."""
    return F.split(strip_trailing_commas(value), ",", -1)


def class_token(toks: Column) -> Column:
    return F.element_at(toks, -1)


def n_feature_tokens(toks: Column) -> Column:
    return F.size(toks) - F.lit(1)


def encode_label(token: Column, zero_class: str = DEFAULT_ZERO_CLASS) -> Column:
    """0.0 when the token equals ``zero_class`` exactly, else 1.0."""
    return F.when(token == F.lit(zero_class), F.lit(0.0)).otherwise(F.lit(1.0))


def once(value: Column) -> Column:
    """``value`` as a generated column, which a later filter or projection reads
    instead of working it out again.

    The optimizer copies a projected expression into every filter above it; it
    doesn't do so with generated columns.
    """
    return F.explode(F.array(value))


def numbers(stripped: Column, toks: Column, width: int) -> Column:
    """The ``width`` feature tokens as doubles; null for a line of another width
    or with other characters than those of decimal numbers.

    Among texts of these characters, a cast takes exactly the decimal numbers,
    with characters at or below U+0020 around them; others become null elements.
    ``stripped`` is the line without trailing commas.
    """
    plain = stripped.rlike(r"^[0-9+\-.eE,\x00-\x20]*,[^,]*\z")
    return F.when((F.size(toks) == width + 1) & plain, F.slice(toks, 1, width).try_cast("array<double>"))


def if_finite(nums: Column) -> Column:
    """``nums`` if no element is null or infinite, else null.

    Whether an array with a null element contains a value that none of its
    elements has is null, not false.
    """
    inf = F.lit(float("inf"))
    return F.when(~F.array_contains(nums, inf) & ~F.array_contains(nums, -inf), nums)


def reject_reason(value: Column, stripped: Column, toks: Column, features: Column, width: int) -> Column:
    """The first rule a line breaks, or null for a valid line, which has ``features``.

    ``blank`` (nothing but characters <= U+0020), ``width`` (wrong number of
    feature tokens), ``not_numeric`` (a token is not a number), ``not_finite``
    (all tokens are numbers but one is NaN or infinite). Only rejected lines
    meet the pattern that tells the last two apart.
    """
    field = rf"{WS_CLASS}*({DECIMAL}|{NON_FINITE}){WS_CLASS}*"
    return (
        F.when(features.isNotNull(), F.lit(None).cast("string"))
        .when(value.isNull() | is_blank(value), F.lit("blank"))
        .when(n_feature_tokens(toks) != F.lit(width), F.lit("width"))
        .when(stripped.rlike(rf"^({field},){{{width}}}[^,]*\z"), F.lit("not_finite"))
        .otherwise(F.lit("not_numeric"))
    )
