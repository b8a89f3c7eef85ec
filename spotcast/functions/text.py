"""Column expressions for reading numbers out of hand-written text fields.

All of them are built-in Spark expressions, so they run inside whole-stage code
generation.  Text is trimmed of every character up to U+0020 (space, tab, CR,
LF and the other control characters), which is what the project's text readers
have always done.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Characters the readers treat as padding: U+0000 to U+0020.
_EDGE_PADDING = r"^[\x00-\x20]+|[\x00-\x20]+\z"
_NON_PADDING = r"[^\x00-\x20]"

# A decimal number in the usual notation: optional sign, digits with an optional
# point (or a point and digits), optional exponent.
DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"
INTEGER_PATTERN = r"^[+-]?\d+\z"
NAN_PATTERN = r"^[+-]?NaN\z"
POS_INF_PATTERN = r"^\+?Infinity\z"
NEG_INF_PATTERN = r"^-Infinity\z"


def strip_padding(c: Column) -> Column:
    """Remove leading and trailing characters up to U+0020."""
    return F.regexp_replace(c, _EDGE_PADDING, "")


def is_blank(c: Column) -> Column:
    """True when the text holds only characters up to U+0020 (or nothing)."""
    return ~F.coalesce(c.rlike(_NON_PADDING), F.lit(False))


def is_decimal_text(t: Column) -> Column:
    """True for a stripped decimal number (NaN and Infinity excluded)."""
    return F.coalesce(t.rlike(DECIMAL_PATTERN), F.lit(False))


def is_integer_text(t: Column) -> Column:
    return F.coalesce(t.rlike(INTEGER_PATTERN), F.lit(False))


def parse_number(t: Column) -> Column:
    """Stripped text to double, or null when it is not a number.

    Accepts decimal notation and the spellings ``NaN`` and ``Infinity`` with an
    optional sign; rejects other spellings such as ``nan`` or ``inf``.
    """
    return (F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
            .when(t.rlike(NAN_PATTERN), F.lit(float("nan")))
            .when(t.rlike(POS_INF_PATTERN), F.lit(float("inf")))
            .when(t.rlike(NEG_INF_PATTERN), F.lit(float("-inf"))))


def clean_measure(c: Column) -> Column:
    """Parse a weather measure from text; never null.

    Null, empty and ``null`` in any letter case give 0.0, as does anything that is
    not a number (``T`` for a trace of rain, ``nan``, ``1,5``).
    """
    t = strip_padding(c)
    return (F.when(t.isNull() | (t == "") | (F.lower(t) == "null"), F.lit(0.0))
            .otherwise(F.coalesce(parse_number(t), F.lit(0.0))))
