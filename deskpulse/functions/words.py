"""Normalization and tokenization of free text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    java_method,
    lit,
    lower,
    regexp_extract_all,
    when,
)

from deskpulse.functions.columns import ColumnLike, as_column

_TERM_PATTERN = r"\p{L}{3,}+"


def normalize_text(text: ColumnLike) -> Column:
    """Normalize text to Unicode NFC and lowercase it.

    Spark has no NFC function, but it bundles ICU for collations, so normalization can run inside the JVM.
    """
    nfc_text = java_method(
        lit("com.ibm.icu.text.Normalizer"), lit("compose"), text, lit(False)
    )
    return when(as_column(text).isNotNull(), lower(nfc_text))


def distinct_terms(text: ColumnLike) -> Column:
    """Extract distinct tokens of three or more letters, in order of first appearance."""
    return array_distinct(regexp_extract_all(text, lit(_TERM_PATTERN), 0))
