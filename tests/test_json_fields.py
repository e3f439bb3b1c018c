"""Compare JSON field extraction with Python's parser on truncations and single-character edits of synthetic values."""

import json
import re

import pytest
from pyspark.sql.functions import struct

from deskpulse.functions import fields, json_text
from tests.checks import evaluate

INVALID_JSON = object()


def generate_mutations(text):
    """Yield truncations and single-character deletions, insertions and substitutions at every position."""
    for position in range(len(text) + 1):
        prefix, suffix = text[:position], text[position:]
        yield from (prefix, prefix + suffix[1:])
        for character in '"\\\n ,:]}07.é':
            yield from (prefix + character + suffix, prefix + character + suffix[1:])


def parse(text):
    try:
        return json.loads(text)
    except ValueError:
        return INVALID_JSON


def member(value, name, *types):
    field_value = value.get(name) if isinstance(value, dict) else None
    return field_value if isinstance(field_value, types) else None


def number(value, name):
    field_value = member(value, name, str, int, float)
    return (
        float(field_value)
        if re.fullmatch(r" *(\d+\.?\d*|\.\d+) *", str(field_value))
        else None
    )


def author(value):
    return member(value, "id", str), member(value, "type", str)


def assignee(value):
    assignee_id = number(value, "id")
    return (
        (
            int(assignee_id)
            if assignee_id is not None and assignee_id.is_integer()
            else None
        ),
    )


def rating(value):
    return number(value, "rating"), member(value, "remark", str)


def tags(value):
    names = (
        [member(tag, "name", str) for tag in value] if isinstance(value, list) else []
    )
    return ([name for name in names if name and name.strip()],)


CASES = [
    (
        "author",
        '{"id": "0a", "type": "user"}',
        [fields.author_id, fields.author_type],
        author,
    ),
    ("assignee", '{"id": 81, "type": "admin"}', [fields.assignee_id], assignee),
    (
        "conversation_rating",
        '{"rating": 4, "remark": "a,", "created_at": 17}',
        [fields.rating, fields.remark],
        rating,
    ),
    (
        "tags",
        json.dumps([{"type": "tag", "id": "7", "name": name} for name in "xy"]),
        [fields.tag_names],
        tags,
    ),
]


@pytest.mark.parametrize(("column", "usual", "readers", "expected"), CASES)
def test_fields_match_strict_parser(spark, column, usual, readers, expected):
    mutations = sorted(set(generate_mutations(usual)))
    fields_struct = struct(
        ~json_text.is_json(column), *(reader() for reader in readers)
    )
    for text, actual in zip(
        mutations,
        evaluate(spark, fields_struct, f"{column} string", mutations),
        strict=True,
    ):
        value = parse(text)
        assert actual == (value is INVALID_JSON, *expected(value)), text


@pytest.mark.parametrize(
    ("column", "read", "cases"),
    [
        (
            "conversation_rating",
            fields.rating,
            {
                '{"rating": 5},"remark":"x"': None,
                '{"rating": 5},1': None,
                '{"rating": 5},1]': None,
                '{"rating": 1, "rating": 4}': 4.0,
                '{"rating": 1e100}': 1e100,
                '{"rating": "-1E+100"}': -1e100,
                '{"rating": 1e999}': None,
                '{"rating": "1e999"}': None,
            },
        ),
        (
            "assignee",
            fields.assignee_id,
            {'{"id": 101}}]junk': None, '{"id": 101}]': None, '{"id": 1, "id": 2}': 2},
        ),
        (
            "author",
            fields.author_type,
            {'{"type": "user"},"a":1': None, '{"type": "bot", "type": "user"}': "user"},
        ),
        (
            "tags",
            fields.tag_names,
            {'[{"name": "a"}]}]x': [], '[{"name": "a", "name": "b"}]': ["b"]},
        ),
    ],
)
def test_handles_trailing_text_duplicate_keys_and_large_numbers(
    spark, column, read, cases
):
    assert evaluate(spark, read(), f"{column} string", cases) == list(cases.values())
