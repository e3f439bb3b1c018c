"""Strict parsing of CSV records in a string column, including their id and timestamp fields."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    left,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    replace,
    right,
    size,
    when,
)

from deskpulse.functions.columns import ColumnLike, as_column

# Possessive quantifiers avoid backtracking and stack overflows on long fields.
_FIELD_PATTERN = r'(?:(?:"[^"]*+")++|[^",\r\n]*+)'

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_UTC_OFFSET_PATTERN = rf"(?:Z|[+-]{_HOUR_MINUTE_PATTERN})"
_TIMESTAMP_PATTERN = rf"\A({_DATE_PATTERN}[ T]{_HOUR_MINUTE_PATTERN}:[0-5]\d(?:\.\d{{1,6}})?){_UTC_OFFSET_PATTERN}?\z"


def split_record(text: ColumnLike) -> Column:
    """Split a record's well-formed prefix into fields, keeping quotes. Avoids `from_csv`, which repairs stray quotes."""
    return regexp_extract_all(concat(lit(","), text), lit(rf"\G,({_FIELD_PATTERN})"), 1)


def is_valid_record(text: ColumnLike, fields: ColumnLike, num_fields: int) -> Column:
    """Check that `split_record` returned `num_fields` fields covering the whole text, ignoring a trailing newline."""
    rejoined = array_join(fields, ",")
    terminated_records = [
        concat(rejoined, lit(line_ending)) for line_ending in ("\n", "\r\n")
    ]
    return (size(fields) == num_fields) & as_column(text).isin(
        rejoined, *terminated_records
    )


def is_complete_line(line: Column) -> Column:
    """Check whether a line consists of any number of well-formed fields and an optional trailing carriage return."""
    return line.rlike(rf"\A(?:{_FIELD_PATTERN},)*+{_FIELD_PATTERN}\r?\z")


def has_unclosed_quote(line: Column) -> Column:
    """Check whether an otherwise well-formed line ends inside a quoted field."""
    return line.rlike(rf'\A(?:{_FIELD_PATTERN},)*+"(?:[^"]++|"")*+\z')


def unquoted(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes. Empty fields become null."""
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unescaped)
        .otherwise(field)
    )


def normalize_id(text: ColumnLike) -> Column:
    """Strip spreadsheet formatting from an id, so ` 0042.0` becomes `42`. Returns null unless only digits remain."""
    return nullif(
        regexp_extract(text, r"\A *+0*([1-9]\d*+|0)(?:\.0++)? *+\z", 1), lit("")
    )


def utc_time(text: ColumnLike) -> Column:
    """Parse an ISO timestamp to UTC, or null if invalid. Values without `Z` or an offset are assumed to be UTC."""
    local_time = regexp_extract(text, _TIMESTAMP_PATTERN, 1).try_cast("timestamp_ntz")
    suffix = right(text, lit(len("+00:00")))
    offset = when(left(suffix, lit(1)).isin("+", "-"), suffix).otherwise("00:00")
    return local_time - offset.try_cast("interval hour to minute")
