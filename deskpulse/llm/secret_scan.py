"""Find and mask credentials in documents using only built-in Spark functions (no UDFs)."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    coalesce,
    col,
    concat,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from deskpulse.llm.runtime import stored
from deskpulse.llm.spans import find_gaps, prefix_scan, union, evaluate_once
from deskpulse.llm.trigram_index import (
    build_index,
    search_index,
    build_trigram_query,
    get_query_trigrams,
)
from deskpulse.operators.joins import broadcast_if_small


@dataclass(frozen=True)
class SecretRule:
    """A secret detection rule. A match is reported if capture group `value_group` has at least `min_length` characters.

    The pattern must have the same semantics in Java, which executes it, and Python, which derives its trigrams.
    """

    kind: str
    pattern: str
    value_group: int = 0
    min_length: int = 1

    def __post_init__(self) -> None:
        if re._parser.parse(self.pattern).getwidth()[0] == 0:
            raise ValueError(f"The pattern of {self.kind} can match the empty string")


# Values assigned to credential keywords, access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        value_group=2,
        min_length=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)

# Well-known key and token formats.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*(?:-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule(
        "jwt",
        r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+",
    ),
)

RULES = BASE_RULES + FORMAT_RULES


def find_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Add or replace `secrets`: the `kind`, `start` and `end` of each match in `text`, with offsets in code points.

    Each rule finds the leftmost non-overlapping matches, then drops those whose value is too short. Secrets are sorted
    by start offset, then by rule order.

    A rule runs only on documents that satisfy its trigram query, or on all documents if it has none. `index` can be a
    precomputed `build_index` result for these documents; otherwise the postings that the rules need are built here.

    Null and empty texts have no secrets, and long texts are scanned in full. Every row gets its own result, even if its
    `doc_id` is duplicated; rows with a null id are scanned with all rules. Empty input returns an empty DataFrame.
    """
    queries = {
        rule: query for rule in rules if (query := build_trigram_query(rule.pattern))
    }
    df = documents.select(struct("*").alias("row"), col("doc_id").cast("long"))
    if queries:
        if index is None:
            index = build_index(documents, get_query_trigrams(queries.values()))
        candidates = stored(search_index(index, list(queries.values())))
        df = df.join(broadcast_if_small(candidates), "doc_id", "left")

    text = col("row.text")
    rule_matches = []
    for rule_index, rule in enumerate(rules):
        has_match = text.rlike(rule.pattern)
        if rule in queries:
            is_candidate = coalesce(
                col("passes")[list(queries).index(rule)], col("doc_id").isNull()
            )
            has_match = is_candidate & has_match
        rule_matches.append(
            when(has_match, _find_rule_matches(text, rule, rule_index)).otherwise(
                array()
            )
        )
    secrets = transform(
        sort_array(concat(*rule_matches)),
        lambda match: struct(
            *(match[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    return df.select(col("row").withField("secrets", secrets).alias("row")).select(
        "row.*"
    )


def _find_rule_matches(text: Column, rule: SecretRule, rule_index: int) -> Column:
    """Return the matches of `rule` in `text` with their offsets.

    Spark has no function that returns all match offsets, so they are computed as a prefix sum of match and gap lengths.
    """
    pattern = lit(rule.pattern)

    def get_lengths(strings: Column) -> Column:
        return transform(strings, lambda string: F.length(string))

    match_lengths = get_lengths(regexp_extract_all(text, pattern, 0))
    offset_deltas = zip_with(
        get_lengths(split(text, pattern)),
        match_lengths,
        lambda gap, length: gap + length,
    )
    matches = arrays_zip(
        match_lengths.alias("size"),
        prefix_scan(offset_deltas, lambda acc, x: acc + x).alias("end"),
        get_lengths(regexp_extract_all(text, pattern, rule.value_group)).alias("value"),
    )
    return transform(
        F.filter(matches, lambda match: match["value"] >= rule.min_length),
        lambda match: struct(
            (match["end"] - match["size"]).alias("start"),
            lit(rule_index).alias("order"),
            lit(rule.kind).alias("kind"),
            match["end"].alias("end"),
        ),
    )


def mask_secrets(
    documents: DataFrame, rules: Sequence[SecretRule] = RULES, mask: str = "[SECRET]"
) -> DataFrame:
    """Replace each merged span of secrets in `text` with `mask`. All rows and all other columns are preserved."""
    wrapped = documents.select(
        "doc_id", "text", struct("*").dropFields("text").alias("others")
    )

    def apply_mask(characters: Column) -> Column:
        gaps = find_gaps(union(col("secrets")), size(characters))
        parts = transform(
            gaps,
            lambda gap: array_join(
                F.slice(characters, gap["start"] + 1, gap["end"] - gap["start"]), ""
            ),
        )
        return array_join(parts, mask)

    text = when(
        size("secrets") > 0, evaluate_once(split("text", ""), apply_mask)
    ).otherwise(col("text"))
    columns = [
        (text if name == "text" else col("others")[name]).alias(name)
        for name in documents.columns
    ]
    return find_secrets(wrapped, rules).select(*columns)
