"""JSON objects read with each value's exact type and number text.

Spark's JSON reader turns any value into text for a string field, writes numbers anew ('3.450' becomes
'3.45') and stops reading after the first value. Here every string of the JSON text first
gets the letter s in front and every number becomes a string with the letter n, so the reader
returns the original text of both and tells them from ``true``, lists and objects. An end mark that no
marked text can hold shows that the value was the whole text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Quantifiers are possessive, so long texts are matched without backtracking.
_STRING = r'[^"\\]*+(?:\\.[^"\\]*+)*+'
_STRINGS = rf'(?s)"({_STRING})"'
# A number with everything since the last one, strings whole, so that numbers inside strings stay.
_NUMBERS = (rf'(?s)\G([^"0-9-]*+(?:"{_STRING}"[^"0-9-]*+)*+)'
            r'(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?![0-9A-Za-z.+-])')
# A list as Spark's reader writes it again, without white space.
_STRING_LIST = rf'(?s)^\[(?:(?:"s{_STRING}"|null),?+)*+\]$'
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END = "end"


def _marked(text: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(text, _STRINGS, '"s$1"'), _NUMBERS, '$1"n$2"')


def with_evaluated(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is costly to compute and used by many others.

    Exploding a list of one keeps Spark from copying the expression into every one that uses it.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))


def with_json_object(df: DataFrame, name: str, text: Column, fields: tuple[str, ...]) -> DataFrame:
    """Add column ``name``: the marked ``fields`` of a text that is exactly one JSON object, else null.

    Read them with the functions below. Of a repeated key the last counts.
    """
    members = T.StructType([T.StructField(field, T.StringType()) for field in (*("s" + f for f in fields), _END)])
    read = F.from_json(F.concat(F.lit("["), _marked(text), F.lit(f',{{"{_END}":""}}]')), T.ArrayType(members), _STRICT)
    df, found = with_evaluated(df, name, read), F.col(name)
    return df.withColumn(name, F.when((F.size(found) == 2) & F.element_at(found, 2)[_END].isNotNull(), F.element_at(found, 1)))


def is_json(text: Column) -> Column:
    """Whether a text is exactly one JSON value of any type."""
    read = F.from_json(F.concat(F.lit("["), _marked(text), F.lit(f',"{_END}"]')), "array<string>", _STRICT)
    return F.coalesce((F.size(read) == 2) & (F.element_at(read, 2) == _END), F.lit(False))


def _unmarked(value: Column) -> Column:
    return F.substring(value, 2, 2**31 - 1)


def string_value(value: Column) -> Column:
    """A JSON string's text; null for other types."""
    return F.when(value.startswith("s"), _unmarked(value))


def number_text(value: Column) -> Column:
    """A JSON number as it was written; null for other types."""
    return F.when(value.startswith("n"), _unmarked(value))


def text_value(value: Column) -> Column:
    """A JSON string's text or a number as it was written; null for other types."""
    return F.when(value.startswith("s") | value.startswith("n"), _unmarked(value))


def int_value(value: Column) -> Column:
    """A JSON number without fraction and exponent, within 32 bits; null for others."""
    return F.when(value.rlike("^n-?[0-9]+$"), _unmarked(value).try_cast("int"))


def string_list(value: Column) -> Column:
    """A JSON list of strings and nulls; null for other types and for lists holding others."""
    return F.when(value.rlike(_STRING_LIST), F.transform(F.from_json(value, "array<string>"), _unmarked))
