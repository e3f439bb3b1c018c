"""Test column expressions on hand-picked inputs. The malformed JSON and CSV values are synthetic."""

import random
from datetime import date, datetime
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import array, explode, lit, struct, transform, when

from deskpulse import Band
from deskpulse.functions import (
    csv_text,
    fields,
    json_text,
    labels,
    ratios,
    times,
    words,
)
from tests.checks import evaluate
from tests.desks import make_csv_record


def check(spark, column, schema, cases):
    assert (
        dict(zip(cases, evaluate(spark, column, schema, cases), strict=True)) == cases
    )


def test_json_validation_is_strict(spark):
    valid = ["{}", "[]", "null", "4", '"x"', ' {\n"a": [1]} ']
    invalid = [
        "",
        " ",
        "{'a': 1}",
        '{"a": 1',
        '{"a": 1,}',
        "[01]",
        "[NaN]",
        "{} x",
        "{}}",
        "[]]",
        "1, 2",
        '"a\tb"',
    ]
    check(
        spark,
        json_text.is_json("text"),
        "text string",
        dict.fromkeys(valid, True) | dict.fromkeys(invalid, False),
    )


@pytest.mark.parametrize("accept_bare", [False, True])
def test_assignee_id_parsing(spark, accept_bare):
    cases = {
        '{"id": 101, "type": "admin"}': 101,
        '{"type":"admin","id":"102"}': 102,
        '{\n  "id": -3\n}': -3,
        "101": 101 if accept_bare else None,
        '{"id": 0101, "type": "admin"}': None,
        '{"id": 99999999999999999999, "type": "admin"}': None,
        '{"id": 101, "type": "admin"} x': None,
        '{"id": 1.5}': None,
        '{"id": true}': None,
        '{"ID": 101}': None,
        '[{"id": 101}]': None,
        "pending": None,
        None: None,
    }
    check(spark, fields.assignee_id(accept_bare), "assignee string", cases)


def test_rating_parsing_and_rounding(spark):
    numeric_cases = {
        "4": (4.0, 4),
        '"4"': (4.0, 4),
        "4.5": (4.5, 5),
        "-2.5": (-2.5, -3),
        "1e1": (10.0, 10),
    }
    invalid = ['"top"', '""', '"NaN"', '"Infinity"', '"4d"', "true", "null", "[4]"]
    cases = (
        numeric_cases | {"1e12": (1e12, None)} | dict.fromkeys(invalid, (None, None))
    )
    ratings = struct(fields.rating(), fields.rounded_rating())
    check(
        spark,
        ratings,
        "conversation_rating string",
        {f'{{"rating": {text}}}': pair for text, pair in cases.items()},
    )


def test_remark_is_decoded_without_truncation(spark):
    long_remark = "é " * 20_000
    remarks = {
        f'"{long_remark}"': long_remark,
        '"\\u00e9\\n"': "é\n",
        '""': "",
        "{}": None,
    }
    cases = {f'{{"remark": {text}}}': remark for text, remark in remarks.items()}
    check(spark, fields.remark(), "conversation_rating string", cases)


def test_author_parsing_is_independent_of_json_formatting(spark):
    cases = {
        '{"id": "0a1f", "type": "user"}': ("0a1f", "user"),
        '{"type":"user","id":"0a1f"}': ("0a1f", "user"),
        '{"id": "0a1f", "type": "\\u0075ser"}': ("0a1f", "user"),
        '{"id": "0a1f", "type": "user"}\n': ("0a1f", "user"),
        '{"id": 7, "type": "Admin"}': ("7", "Admin"),
        '{"id": [7], "type": {}}': (None, None),
        '{"id": "0a1f", "type": "user"': (None, None),
    }
    check(
        spark, struct(fields.author_id(), fields.author_type()), "author string", cases
    )


def test_tag_parsing_skips_only_invalid_elements(spark):
    mixed_tags = '[{"name": " b"}, "x", 5, null, {"name": 5}, {"name": ""}, {"name": "\\t\\u00a0"}, {"name": " b"}]'
    empty_cases = dict.fromkeys([None, "", '{"name": "a"}', '[{"name": "a"}'], [])
    check(
        spark,
        fields.tag_names(),
        "tags string",
        {mixed_tags: [" b", " b"]} | empty_cases,
    )
    check(
        spark,
        fields.tag_names(keep_blank=True),
        "tags string",
        {mixed_tags: [" b", "\t\u00a0", " b"]},
    )
    check(spark, fields.topic(), "tags string", {mixed_tags: " b", "[]": ""})


def test_whole_seconds_between_counts_second_boundaries(spark):
    start = times.literal(datetime(2025, 1, 6, 10, 0, 0, 900_000))
    durations = struct(
        times.whole_seconds_between(start, "end"), times.seconds_between(start, "end")
    )
    check(
        spark,
        durations,
        "end timestamp_ntz",
        {datetime(2025, 1, 6, 10, 5, 1, 100_000): (301, 300.2)},
    )


def test_timestamp_truncation_ignores_session_time_zone(spark):
    new_york_dst_gap = datetime(2025, 3, 9, 2, 30, 7, 500)
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 500)
    truncated = struct(
        times.truncate_to_second("created_at"), times.hour_start(), times.week_start()
    )
    cases = {
        new_york_dst_gap: (
            datetime(2025, 3, 9, 2, 30, 7),
            datetime(2025, 3, 9, 2),
            date(2025, 3, 3),
        ),
        before_epoch: (
            datetime(1969, 12, 31, 23, 59, 59),
            datetime(1969, 12, 31, 23),
            date(1969, 12, 29),
        ),
    }
    check(spark, truncated, "created_at timestamp_ntz", cases)


def test_weekday_numbering_conventions(spark):
    weekday_numbers = array(
        times.weekday_from_monday(), times.weekday_from_sunday(), times.iso_weekday()
    )
    monday = datetime(2025, 1, 6)
    sunday = datetime(2025, 1, 5)
    check(
        spark,
        weekday_numbers,
        "created_at timestamp_ntz",
        {monday: [0, 1, 1], sunday: [6, 0, 7]},
    )


@pytest.mark.parametrize(
    ("rounding", "mode"),
    [
        (ratios.HALF_AWAY_FROM_ZERO, ROUND_HALF_UP),
        (ratios.HALF_TO_EVEN, ROUND_HALF_EVEN),
    ],
)
def test_rounding_matches_decimal_arithmetic(spark, rounding, mode):
    pairs = spark.range(-100, 900).withColumn(
        "count", explode(lit([1, 3, 8, 20, 40, 200]))
    )
    for total, count, rounded in pairs.select(
        "*", ratios.rounded_ratio("id", "count", 2, rounding)
    ).collect():
        assert rounded == float(
            (Decimal(total) / count).quantize(Decimal("0.01"), mode)
        )


def test_ratios_are_null_for_zero_denominator(spark):
    check(
        spark,
        array(ratios.percent("n", "n"), ratios.rounded_percent("n", "n")),
        "n long",
        {0: [None, None]},
    )


def test_tenths_of_minutes(spark):
    check(
        spark,
        ratios.tenths_of_minutes("s"),
        "s long",
        {0: 0, 2: 0, 3: 1, -2: 0, -3: -1, 489: 82, None: None},
    )


def test_week_labels(spark):
    cases = {
        date(2025, 1, 6): "6 – 12 jan 2025",
        date(2024, 12, 30): "30 déc – 5 jan 2025",
        date(2025, 7, 28): "28 jul – 3 aoû 2025",
    }
    check(spark, labels.week_label(), "week_start date", cases)


def test_status_colour_thresholds_are_inclusive(spark):
    check(
        spark,
        labels.status_colour("x", Band(75, 65)),
        "x int",
        {75: "green", 74: "amber", 65: "amber", 64: "red"},
    )
    cases = {5.0: "green", 5.1: "amber", 8.0: "amber", 8.1: "red", None: None}
    check(spark, labels.status_colour("x", Band(5, 8)), "x double", cases)


def test_terms_ignore_case_and_unicode_form(spark):
    cases = {
        "TRE\u0300S bien, très l'été 42abc": ["très", "bien", "été", "abc"],
        "": [],
        None: None,
    }
    check(
        spark, words.distinct_terms(words.normalize_text("text")), "text string", cases
    )


def parse_three_csv_fields():
    raw_fields = csv_text.split_record("text")
    return when(
        csv_text.is_valid_record("text", raw_fields, 3),
        transform(raw_fields, csv_text.unquoted),
    )


def test_csv_round_trip(spark):
    rng = random.Random(6)
    records = [
        ["".join(rng.choices('"", \r\n\t\\#é\0', k=size)) for size in (1, 4, 2)]
        for _ in range(2000)
    ]
    check(
        spark,
        parse_three_csv_fields(),
        "text string",
        {make_csv_record(values): values for values in records},
    )


def test_csv_record_parsing(spark):
    cases = {
        'a,"b,""é""\r\nc", d ': ["a", 'b,"é"\r\nc', " d "],
        ',"",""""\n': [None, None, '"'],
        'a,b,"' + '""x' * 50_000 + '"': ["a", "b", '"x' * 50_000],
    }
    malformed = [
        "",
        "a,b",
        "a,b,c,",
        'a,b,"c',
        'a,"b"x,c',
        'a,b"x,c',
        "a,b\n,c",
        "a,b,c\na,b,c",
    ]
    check(
        spark, parse_three_csv_fields(), "text string", cases | dict.fromkeys(malformed)
    )


def test_csv_id_normalization(spark):
    cases = {" 0042.0": "42", "00": "0", "100.000 ": "100", "9" * 50: "9" * 50}
    invalid = ["4.5", "-4", "4 2", ".0", " ", "1e3"]
    check(
        spark, csv_text.normalize_id("id"), "id string", cases | dict.fromkeys(invalid)
    )


def test_csv_timestamp_parsing(spark):
    cases = {
        "2025-01-06 10:00:00": datetime(2025, 1, 6, 10),
        "2025-01-06T10:00:00.25Z": datetime(2025, 1, 6, 10, 0, 0, 250_000),
        "2025-01-06 00:30:00+02:00": datetime(2025, 1, 5, 22, 30),
        "2024-02-29 23:45:00.123456-00:30": datetime(2024, 3, 1, 0, 15, 0, 123_456),
    }
    invalid = [
        "2025-02-29 10:00:00",
        "2025-01-06 24:00:00",
        "2025-01-06 10:00",
        "2025-01-06 10:00:00.1234567",
        "x",
    ]
    check(
        spark, csv_text.utc_time("text"), "text string", cases | dict.fromkeys(invalid)
    )
