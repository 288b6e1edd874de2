"""Serialize DataFrame rows as JSON objects and XML elements."""

import re
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    base64,
    coalesce,
    col,
    concat,
    initcap,
    instr,
    lit,
    regexp_replace,
    replace,
    rpad,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    NumericType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
_DOUBLE_PRECISION_DIGITS = 15

# Placeholder for null values in XML output.
XML_NULL = "None"
_XML_FORBIDDEN = r"[\x00-\x08\x0B\x0C\x0E-\x1F\uFFFE\uFFFF]"
# Covers both forbidden and escaped characters with fewer ranges, which Java's regex engine matches ten times faster.
_XML_SPECIAL = r"[&<>\x00-\x1F\uFFFE-\uFFFF]"
_XML_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;"}


def to_json_rows(df: DataFrame) -> DataFrame:
    """Serialize each row as a compact JSON object in a single ``json`` column.

    Keys follow column order, nulls are included, decimals drop trailing zeros, timestamps keep
    microsecond precision and non-ASCII text is not escaped.
    """
    duplicate_names = sorted(
        {name for name in df.columns if df.columns.count(name) > 1}
    )
    if duplicate_names:
        raise ValueError(
            f"A JSON object cannot hold two columns of one name: {', '.join(duplicate_names)}"
        )
    renamed_df, columns = _rename_by_position(df)
    values = [
        _json_value(value, field.dataType).alias(field.name) for field, value in columns
    ]
    json_df = renamed_df.select(to_json(struct(*values), _JSON_OPTIONS).alias("json"))
    return json_df.select(_lower_case_escapes(col("json")).alias("json"))


def to_xml_rows(df: DataFrame, row_tag: str) -> DataFrame:
    """Serialize each row as an XML element with one child per column, in a single ``xml`` column.

    Decimals keep their scale, nulls are written as ``None`` and invalid XML characters are dropped.
    """
    renamed_df, columns = _rename_by_position(df)
    children = [
        fragment for field, value in columns for fragment in _xml_element(field, value)
    ]
    return renamed_df.select(
        concat(lit(f"<{row_tag}>"), *children, lit(f"</{row_tag}>")).alias("xml")
    )


def xml_name(column: str) -> str:
    """Sanitize a column name for use as an XML element name: ``count(id)`` becomes ``count_id_``."""
    return re.sub(r"^(?![^\W\d])", "_", re.sub(r"[^\w.-]", "_", column))


def with_unique_column_names(df: DataFrame) -> DataFrame:
    """Deduplicate column names with numeric suffixes, comparing them case-insensitively after XML sanitization."""

    def normalize(name: str) -> str:
        return xml_name(name).lower()

    input_names = set(map(normalize, df.columns))
    output_names = {}
    for name in df.columns:
        if normalize(name) in output_names:
            name = next(
                candidate
                for suffix in count(2)
                if normalize(candidate := f"{name}_{suffix}")
                not in input_names | output_names.keys()
            )
        output_names[normalize(name)] = name
    return df.toDF(*output_names.values())


def _rename_by_position(
    df: DataFrame,
) -> tuple[DataFrame, list[tuple[StructField, Column]]]:
    """Rename the columns by position, because input names may be duplicated or contain dots."""
    names = [f"column_{position}" for position in range(len(df.columns))]
    return df.toDF(*names), [
        (field, col(name)) for field, name in zip(df.schema, names)
    ]


def _json_value(value: Column, data_type: DataType) -> Column:
    fits_in_double = (
        isinstance(data_type, DecimalType)
        and data_type.precision <= _DOUBLE_PRECISION_DIGITS
    )
    return value.cast("double") if fits_in_double else value


def _lower_case_escapes(json_col: Column) -> Column:
    r"""Lowercase Spark's Unicode escapes (``\u001F`` to ``\u001f``), skipping literal text that resembles one."""
    escape_prefix = r"(?<!\\)((?:\\\\)*+\\u00[01])"
    lowercased = reduce(
        lambda acc, digit: regexp_replace(
            acc, escape_prefix + digit, "$1" + digit.lower()
        ),
        "ABCDEF",
        json_col,
    )
    return when(json_col.contains("\\u00"), lowercased).otherwise(json_col)


def _xml_element(field: StructField, value: Column) -> list[Column]:
    """Return an XML element as fragments, so that the caller can build the row with a single concat."""
    tag = xml_name(field.name)
    start_tag = lit(f"<{tag}>")
    end_tag = lit(f"</{tag}>")
    text = coalesce(_plain_text(value, field.dataType), lit(XML_NULL))
    if isinstance(
        field.dataType,
        (NumericType, BooleanType, DateType, TimestampNTZType, TimestampType),
    ):
        return [start_tag, text, end_tag]
    escaped = regexp_replace(text, _XML_FORBIDDEN, "")
    for character, entity in _XML_ESCAPES.items():
        escaped = replace(escaped, lit(character), lit(entity))
    sanitized_element = replace(
        concat(start_tag, escaped, end_tag), lit(f"></{tag}>"), lit(" />")
    )
    is_empty_or_special = (text == "") | text.rlike(_XML_SPECIAL)
    return [
        when(is_empty_or_special, sanitized_element).otherwise(
            concat(start_tag, text, end_tag)
        )
    ]


def _plain_text(value: Column, data_type: DataType) -> Column:
    text = value.cast("string")
    if isinstance(data_type, BinaryType):
        return base64(value)
    if isinstance(data_type, BooleanType):
        return initcap(text)
    if isinstance(data_type, (TimestampNTZType, TimestampType)):
        return when(
            text.contains("."), rpad(text, instr(text, ".") + 6, "0")
        ).otherwise(text)
    return text
