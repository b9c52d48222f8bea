"""Column expressions for cleaning and parsing text.

Everything here is a built-in Spark expression, so it stays inside whole-stage
codegen (or the JVM's interpreted array lambdas) and never crosses into Python.
Java regular expressions are used throughout; in them ``\\s`` and ``\\w`` are ASCII.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020: what "stripping" removes from both ends of a value.
CONTROL_AND_SPACE = "".join(chr(i) for i in range(0x21))

# One decimal number: optional sign, digits with an optional fraction (no exponent).
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

# One integer: optional sign and digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def strip(c: Column) -> Column:
    """Remove characters up to U+0020 from both ends; Unicode spaces stay."""
    return F.trim(c, F.lit(CONTROL_AND_SPACE))


def is_blank(c: Column) -> Column:
    """True when the value is null or only characters up to U+0020."""
    return c.isNull() | (F.length(strip(c)) == 0)


def empty_to_null(c: Column) -> Column:
    """An empty string counts as missing."""
    return F.nullif(c, F.lit(""))


def normalize_token(c: Column) -> Column:
    """Token text: stripped, lower-cased, each ASCII white-space run turned into '_'."""
    return F.regexp_replace(F.lower(strip(c)), r"[ \t\n\x0B\f\r]+", "_")


def normalize_newlines(c: Column) -> Column:
    """CR LF and lone CR become LF, then the text is stripped; null becomes ''."""
    return strip(F.regexp_replace(F.coalesce(c, F.lit("")), r"\r\n?", "\n"))


def parse_decimal(c: Column) -> Column:
    """A stripped plain decimal number as double, else null ('three', 'NaN', '3.1/4')."""
    s = strip(c)
    return F.when(s.rlike(DECIMAL_PATTERN), s.try_cast("double"))


def parse_int32(c: Column) -> Column:
    """A stripped signed integer within the 32-bit range, else null ('3 years', '2.5')."""
    s = strip(c)
    return F.when(s.rlike(INTEGER_PATTERN), s.try_cast("int"))


def truncated_int32(c: Column) -> Column:
    """A stripped decimal number truncated toward zero, within the 32-bit range, else null.

    '12.0' and ' 12 ' give 12; 'abc', 'NaN', 'Infinity' and '99999999999' give null.
    """
    s = strip(c)
    whole = F.regexp_extract(s, r"^([+-]?[0-9]*)", 1)
    whole = F.when(whole.isin("", "+", "-"), F.lit("0")).otherwise(whole)
    return F.when(s.rlike(DECIMAL_PATTERN), whole.try_cast("int"))


def split_list(c: Column, separators: str = r"[,;\n]") -> Column:
    """Split a typed list at the separators, strip pieces and drop empty ones."""
    pieces = F.split(F.coalesce(c, F.lit("")), separators)
    return F.filter(F.transform(pieces, strip), lambda x: F.length(x) > 0)


def clean_items(c: Column) -> Column:
    """Strip each list item and drop items that end up empty (or are null); null lists become []."""
    items = F.coalesce(c, F.array().cast("array<string>"))
    return F.filter(F.transform(items, strip), lambda x: x.isNotNull() & (F.length(x) > 0))


def empty_list() -> Column:
    """An empty ``array<string>``."""
    return F.array().cast("array<string>")
