"""Validate raw strings and cast them to their schema types."""

from pyspark.sql import Column
from pyspark.sql.functions import length, rpad, rtrim, substring, trim, when

from bunkhouse.schema import SPARK_TYPES, Field

# Accepted input formats. Spark's casts alone would also accept tabs, a bare year or a time zone.
_TYPE_PATTERNS = {
    "integer": r"\A *[+-]?[0-9]+ *\z",
    "timestamp": (
        r"\A *(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
        r"(?:[T ](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?)? *\z"
    ),
}


def cast_field(field: Field, text: Column) -> Column:
    """Cast ``text`` to the field's type, returning null if it fails validation.

    A string over the length limit is truncated if the excess is only trailing spaces, and is invalid otherwise.
    """
    if field.kind != "text":
        return when(
            text.rlike(_TYPE_PATTERNS[field.kind]),
            trim(text).try_cast(SPARK_TYPES[field.kind]),
        )
    max_length = field.max_length
    if max_length is None:
        return text
    resized = (
        rpad(text, max_length, " ") if field.padded else substring(text, 1, max_length)
    )
    return when(length(rtrim(text)) <= max_length, resized)


def violated_rule(field: Field, text: Column) -> Column:
    """Return the violated rule ('null', 'type' or 'length'), assuming ``text`` failed validation."""
    return when(text.isNull(), "null").otherwise(
        "length" if field.kind == "text" else "type"
    )


def is_blank(text: Column) -> Column:
    """Return whether the string is empty or contains only spaces."""
    return trim(text) == ""
