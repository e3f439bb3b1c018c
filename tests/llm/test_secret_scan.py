"""Test secret scanning against a Python regex reference implementation. All credentials here are fake."""

import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from deskpulse.llm.queries import document_secrets
from deskpulse.llm.secret_scan import (
    FORMAT_RULES,
    RULES,
    SecretRule,
    find_secrets,
    mask_secrets,
)
from deskpulse.llm.trigram_index import build_index, search_index, build_trigram_query
from tests.checks import assert_rows_equal, get_final_plan
from tests.llm.corpora import documents, make_prose, load_sample_texts

REFERENCE_RULES = [
    (
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]+", 0, 16),
    *((rule.kind, rule.pattern, 0, 1) for rule in FORMAT_RULES),
]
PATTERNS = [rule.pattern for rule in RULES]
PATTERNS += [
    r"(abc|de+fgh)x?yz",
    r"a(bc){2,}d|x",
    r"(?i)[Aa]b[^c]def(ghi)*",
    r"ab.cd\bé",
]


def reference_scan(text):
    matches = [
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def satisfies_query(text, query):
    return all(
        any(
            all(trigram in text.lower() for trigram in alternative)
            for alternative in clause
        )
        for clause in query
    )


def test_builds_trigram_queries_for_simple_patterns():
    assert build_trigram_query("AKIA[A-Z0-9]+") == {
        frozenset([frozenset(["aki", "kia"])])
    }
    assert build_trigram_query("abc.*(def|xyz)s?") == {
        frozenset([frozenset(["abc"])]),
        frozenset([frozenset(["def"]), frozenset(["xyz"])]),
    }
    assert [rule.kind for rule in RULES if not build_trigram_query(rule.pattern)] == [
        "hex"
    ]


@pytest.mark.parametrize("pattern", PATTERNS)
@settings(deadline=None, max_examples=30, database=None)
@given(data=st.data())
def test_every_regex_match_satisfies_trigram_query(pattern, data):
    assert satisfies_query(
        data.draw(st.from_regex(re.compile(pattern, re.ASCII))),
        build_trigram_query(pattern),
    )


def test_full_index_search_matches_brute_force(spark):
    rng = random.Random(0)
    rows = [
        (n, "".join(rng.choices(["abc", "DEF", "xyz", "é", " ", "kia", "aki"], k=4)))
        for n in range(-70, 140)
    ]
    queries = [build_trigram_query("abc.*(def|xyz)"), build_trigram_query("AKIA")]
    expected = [
        (doc_id, [satisfies_query(text, query) for query in queries])
        for doc_id, text in rows
    ]
    assert_rows_equal(
        search_index(build_index(documents(spark, rows)), queries),
        [row for row in expected if any(row[1])],
    )


def test_handles_edge_case_rows_and_overlapping_candidates(spark):
    rng = random.Random(0)
    fragments = [
        "token",
        "API_KEY",
        "Passwd",
        "=",
        " : ",
        '"',
        "AKIA",
        "0123456789",
        "abcdef",
        "ABCDEFG",
        "🙂",
        "İ",
        "\n",
    ]
    rows = [(n, "".join(rng.choices(fragments, k=14))) for n in range(10, 600)]
    rows += [(1, None), (2, ""), (None, "secret=abcdefghijkl")]
    rows += [(3, "token=secret: abcdefghijklmnop"), (3, "AKIA" + "X" * 14)]
    rows += [(4, "secret=abcdefghijk")] * 2 + [
        (5, make_prose(1, 20_000) + " é 0123456789abcdef" * 3000)
    ]
    rows += [(6, f"ghp_{'x' * 36} xoxb-{'y' * 12} eyJ{'x' * 9}.eyJ{'y' * 9}.z")]
    rows += [
        (
            7,
            "-----BEGIN TEST PRIVATE KEY-----\nbWFkZSB1cA==\n-----END TEST PRIVATE KEY-----",
        )
    ]
    rows += [(8, "eyJ-" * 100_000 + " .eyJ")]
    result = find_secrets(documents(spark, rows, "passes row secrets block")).collect()
    assert_rows_equal(
        [
            (row.doc_id, [tuple(secret) for secret in row.secrets], row.passes)
            for row in result
        ],
        [(doc_id, reference_scan(text), "extra") for doc_id, text in rows],
    )
    assert {secret.kind for row in result for secret in row.secrets} == {
        rule.kind for rule in RULES
    }


def test_masking_merges_nested_secrets_and_preserves_other_text(spark):
    rows = [
        (1, f"🙂 token={'0' * 16}X{'1' * 16}X é {'a' * 16}"),
        (2, "clean"),
        (3, None),
        (4, "f" * 16),
    ]
    masked_df = mask_secrets(documents(spark, rows, "secrets"))
    assert_rows_equal(
        masked_df,
        [
            (*row, "extra")
            for row in [(1, "🙂 [SECRET] é [SECRET]"), *rows[1:3], (4, "[SECRET]")]
        ],
    )


def test_handles_empty_input_and_rejects_pattern_matching_empty_string(spark):
    assert find_secrets(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="empty string"):
        SecretRule("nothing", "a*")


def test_sample_documents_match_reference_without_python_udfs(spark, sample_dir):
    expected = []
    for doc_id, text in load_sample_texts(spark, sample_dir):
        secrets = reference_scan(text)
        spans = ",".join(f"{kind}:{start}:{end}" for kind, start, end in secrets)
        counts = [
            sum(secret[0] == kind for secret in secrets)
            for kind in ("assign", "access", "hex")
        ]
        expected.append(
            (doc_id, *counts, hashlib.sha256(spans.encode()).hexdigest(), spans)
        )
    result_df = document_secrets(spark, sample_dir)
    assert not any(
        keyword in get_final_plan(result_df) for keyword in ("Python", "Arrow")
    )
    assert_rows_equal(result_df, expected)
