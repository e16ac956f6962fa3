"""Text splitting and strict number parsing as column expressions."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits, optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# A whole number: optional minus sign and digits.
INTEGER_PATTERN = r"^-?[0-9]+$"
# Runs of spaces and tabs.
BLANKS = r"[ \t]+"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def jvm_split(col: Column | str, separator: str) -> Column:
    """Splits like Java's ``String.split(regex)``.

    Trailing empty tokens are dropped, leading and inner ones are kept, an empty
    string gives ``[""]`` and a string made only of separators gives ``[]``.
    ``separator`` is a literal string, not a pattern.
    """
    c = _c(col)
    sep = re.escape(separator)
    stripped = F.regexp_replace(c, f"(?:{sep})+$", "")
    return (
        F.when(c.isNull(), F.lit(None))
        .when((c != "") & (stripped == ""), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, sep, -1))
    )


def blank_tokens(col: Column | str) -> Column:
    """Tokens between runs of spaces and tabs, with empty tokens removed."""
    return F.filter(F.split(_c(col), BLANKS), lambda t: t != "")


def parse_decimal(col: Column | str) -> Column:
    """The trimmed text as a double when it is a plain decimal number, else NULL."""
    t = F.trim(_c(col), F.lit(" \t\r\n\v\f"))
    return F.when(t.rlike(DECIMAL_PATTERN), t.cast("double"))


def parse_long(col: Column | str) -> Column:
    """The trimmed text as a 64-bit integer when it is one (in range), else NULL."""
    t = F.trim(_c(col), F.lit(" \t\r\n\v\f"))
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("long"))


def parse_decimal_array(col: Column | str) -> Column:
    """Each element parsed with :func:`parse_decimal`."""
    return F.transform(_c(col), lambda x: parse_decimal(x))


def all_present(arr: Column) -> Column:
    """True when an array has no NULL element."""
    return F.forall(arr, lambda x: x.isNotNull())
