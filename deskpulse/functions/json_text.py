"""Strict parsing of JSON in string columns.

Malformed JSON, an unexpected structure, a missing field and a type mismatch all return null. Parsing uses
variants because `get_json_object` and `from_json` accept single quotes, and `from_json` discards a whole
array if one element is invalid. Duplicate keys resolve to the last value when `ALLOW_DUPLICATE_KEYS_CONF` is
enabled. Both `HelpDesk` and `build_session` enable it.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    concat,
    lit,
    regexp_extract,
    schema_of_variant,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from deskpulse.functions.columns import ColumnLike

ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"

_NUMBER_PATTERN = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"


def _parse_with_envelope(text: ColumnLike) -> Column:
    """Parse `[text, hash]` to expose trailing content, since Spark's parser stops after the first complete value."""
    return try_parse_json(
        concat(lit("["), text, lit(","), xxhash64(text).cast("string"), lit("]"))
    )


def _read(text: ColumnLike, path: str, data_type: str) -> Column:
    return try_variant_get(_parse_with_envelope(text), f"$[0]{path}", data_type)


def _string_or_null(value: Column) -> Column:
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def _number_or_null(text: Column) -> Column:
    return regexp_extract(text, _NUMBER_PATTERN, 0).try_cast("double")


def is_json(text: ColumnLike) -> Column:
    """Check whether the text is exactly one JSON value. Only then is its hash the envelope's second element."""
    return try_variant_get(_parse_with_envelope(text), "$[1]", "long").eqNullSafe(
        xxhash64(text)
    )


def string_member(text: ColumnLike, key: str) -> Column:
    """Extract and decode a JSON field if it is a string."""
    return when(is_json(text), _string_or_null(_read(text, f".{key}", "variant")))


def identifier_member(text: ColumnLike, key: str) -> Column:
    """Extract a string or numeric JSON field as a string."""
    value = _read(text, f".{key}", "variant")
    is_string_or_number = schema_of_variant(value).rlike(
        "^(STRING|BIGINT|DECIMAL|DOUBLE)"
    )
    return when(is_json(text) & is_string_or_number, value.cast("string"))


def integer_member(text: ColumnLike, key: str) -> Column:
    """Extract a JSON field if it is a 64-bit integer, quoted or unquoted."""
    return when(is_json(text), _read(text, f".{key}", "string").try_cast("long"))


def number_member(text: ColumnLike, key: str) -> Column:
    """Extract a JSON field if it is a finite number, quoted or unquoted.

    A plain cast would accept "NaN". The second check rejects values that overflowed to infinity.
    """
    number = _number_or_null(_read(text, f".{key}", "string"))
    return when(is_json(text), _number_or_null(number.cast("string")))


def array_length(text: ColumnLike) -> Column:
    """Return the length of a JSON array, or null if the text is not an array."""
    return when(is_json(text), array_size(_read(text, "", "array<variant>")))


def string_members(text: ColumnLike, key: str) -> Column:
    """Extract a field from each element of a JSON array, with null where it is missing or not a string."""
    return when(
        is_json(text),
        transform(
            _read(text, "", f"array<struct<{key}: variant>>")[key], _string_or_null
        ),
    )
