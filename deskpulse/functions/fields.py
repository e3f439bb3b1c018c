"""Extraction of business fields from the raw tables' coded and JSON columns.

Each function reads its raw column by name and returns an expression with the field's standard alias.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    get,
    lit,
    regexp_extract_all,
    sort_array,
    substring_index,
    when,
)

from deskpulse.functions import json_text
from deskpulse.functions.columns import is_true

# Event types (`part_group`).
MESSAGE = "Message"
ASSIGNMENT = "Assignment"
CLOSE = "Close"
SNOOZE = "Snooze"

# Author types.
CUSTOMER = "user"
AGENT = "admin"
BOT = "bot"

# Ratings that require a review.
LOW_RATINGS = (1, 2)

# Fast-path patterns for the loader's usual formats in the most heavily used JSON columns. A match is valid JSON
# without escapes, so string functions can extract its fields faster than parsing. Other values fall back to the parser.
_TAG_PATTERN = r'\{"type": "tag", "id": "\d++", "name": "[^"\\\x00-\x1f]*+"\}'
_SIMPLE_JSON_PATTERNS = {
    "author": r'\{"id": "\w++", "type": "\w++"\}',
    "assignee": r'\{"id": [1-9]\d*+, "type": "\w++"\}',
    "tags": rf"\[(?:{_TAG_PATTERN}(?:, {_TAG_PATTERN})*+)?\]",
}


def _read(column: str, fast_path: Column, fallback: Column) -> Column:
    return when(
        col(column).rlike(rf"\A{_SIMPLE_JSON_PATTERNS[column]}\z"), fast_path
    ).otherwise(fallback)


def _extract_part(column: str, separator: str, position: int) -> Column:
    """Extract a part like `split_part`, without splitting the whole string. A negative `position` counts from the end."""
    return substring_index(
        substring_index(column, separator, position),
        separator,
        -1 if position > 0 else 1,
    )


def _extract_party_id(column: str, accept_bare: bool) -> Column:
    json_id = when(col(column).contains("{"), json_text.integer_member(column, "id"))
    return json_id.otherwise(col(column).try_cast("long")) if accept_bare else json_id


def assignee_id(accept_bare: bool = False) -> Column:
    """Extract the id of a conversation's assigned agent or inbox. `accept_bare` also allows a plain integer."""
    fast_path = substring_index(_extract_part("assignee", " ", 2), ",", 1).try_cast(
        "long"
    )
    return _read(
        "assignee", fast_path, _extract_party_id("assignee", accept_bare)
    ).alias("assignee_id")


def assignee_type() -> Column:
    """Extract a conversation's assignee type. For human agents, this matches their author type."""
    fallback = json_text.string_member("assignee", "type")
    return _read("assignee", _extract_part("assignee", '"', -2), fallback).alias(
        "assignee_type"
    )


def is_priority() -> Column:
    """Check whether a conversation is marked as a priority. Never null."""
    return col("priority").eqNullSafe("priority").alias("is_priority")


def rating() -> Column:
    """Extract the customer's rating without rounding or range validation."""
    return json_text.number_member("conversation_rating", "rating").alias("rating")


def rounded_rating() -> Column:
    """Return the rating as an integer, rounding half away from zero."""
    return F.round(rating()).try_cast("int").alias("csat_rating")


def remark() -> Column:
    """Extract the rating's free-text remark without truncating or trimming it."""
    return json_text.string_member("conversation_rating", "remark").alias("remark")


def is_visible(name: Column) -> Column:
    """Check whether the string contains any character other than Unicode whitespace."""
    return name.rlike(r"\P{IsWhite_Space}")


def tag_names(keep_blank: bool = False) -> Column:
    """Extract a conversation's non-empty tag names in order, without trimming or deduplicating. Never null."""
    fast_path = regexp_extract_all("tags", lit('"name": "([^"]*+)"'), 1)
    names = _read("tags", fast_path, json_text.string_members("tags", "name"))
    valid_names = F.filter(
        names, lambda name: name != "" if keep_blank else is_visible(name)
    )
    return coalesce(valid_names, array()).alias("tag_names")


def tag_set() -> Column:
    """Return a conversation's distinct tag names, sorted by code point."""
    return sort_array(array_distinct(tag_names())).alias("tag_names")


def topic() -> Column:
    """Return a conversation's first tag name, or an empty string if it has none."""
    return coalesce(get(tag_names(), 0), lit("")).alias("topic")


def author_type() -> Column:
    """Extract an event's author type, preserving case."""
    return _read(
        "author",
        _extract_part("author", '"', -2),
        json_text.string_member("author", "type"),
    ).alias("author_type")


def author_id() -> Column:
    """Extract an event's author id as a string."""
    return _read(
        "author",
        _extract_part("author", '"', 4),
        json_text.identifier_member("author", "id"),
    ).alias("author_id")


def is_event_type(*event_types: str) -> Column:
    """Check whether an event's type exactly matches one of `event_types`."""
    return col("part_group").isin(*event_types)


def sender() -> Column:
    """Return a message's author type. Other events return null and skip author parsing."""
    return when(is_event_type(MESSAGE), author_type()).alias("sender")


def sent_by(*author_types: str) -> Column:
    """Check whether a row is a message from one of `author_types`. Requires a `sender` column."""
    return col("sender").isin(*author_types)


def target_id() -> Column:
    """Extract the id of an assignment's target agent or inbox. Null for other event types."""
    return when(
        is_event_type(ASSIGNMENT), _extract_party_id("assigned_to", accept_bare=True)
    ).alias("target_id")


def has_attachments() -> Column:
    """Check whether an event has at least one attachment. Never null."""
    is_non_empty = (col("attachments") != "[]") & (
        json_text.array_length("attachments") > 0
    )
    return is_true(is_non_empty).alias("has_attachments")
