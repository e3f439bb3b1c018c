"""Test byte-level BPE encoding and sequence packing against the `tokenizers` library."""

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from deskpulse.llm.byte_bpe import ByteBpe
from deskpulse.llm.packing import assemble_sequences, pack_documents
from deskpulse.llm.queries import BYTE_BPE_FILE, packed_pieces, resolve_tokenizer_path
from tests.llm.corpora import documents, make_prose, load_sample_texts

TOKENIZER_PATH = resolve_tokenizer_path(BYTE_BPE_FILE)
REFERENCE_TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)
REFERENCE_TOKENIZER.encode_special_tokens = True
ENCODE = ByteBpe.load(TOKENIZER_PATH).encoder()

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x00\x1c\x85\xa0\u2003\u3000'sa1é²語!🙂",
    "  ",
    "'ll",
    " the",
    "<|endoftext|>",
]


def reference_token_ids(text):
    return REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids


def assert_encoding_matches_reference(texts):
    ids, offsets = ENCODE(pa.array(texts, pa.string()))
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == [
        reference_token_ids(text) for text in texts
    ]


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_token_ids_match_reference(texts):
    assert_encoding_matches_reference(texts)


def test_encoding_matches_reference_for_all_tokens_and_latin_characters():
    tokens = (
        REFERENCE_TOKENIZER.decode([token_id])
        for token_id in range(REFERENCE_TOKENIZER.get_vocab_size())
    )
    assert_encoding_matches_reference([f"x 1{token} {token}" for token in tokens])
    assert_encoding_matches_reference(
        [f" a{chr(code)}b {chr(code) * 2} 1{chr(code)}!" for code in range(0x260)]
    )


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="not a plain"):
        ByteBpe.load(resolve_tokenizer_path("word_bpe_49k.json"))


def test_concatenates_edge_case_rows_into_sequences(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (4, make_prose(1, 20_000)),
        (5, "a" * 50_000),
    ]
    packed_df = pack_documents(
        documents(spark, rows, "ids position start length _partition"),
        TOKENIZER_PATH,
        100,
        end_id=7,
    )
    sequences = (
        assemble_sequences(packed_df, 100, pad_id=9).orderBy("sequence_id").collect()
    )

    expected = [
        token_id for _, text in rows for token_id in [*reference_token_ids(text), 7]
    ]
    ids = np.frombuffer(b"".join(row.ids for row in sequences), "<u4").tolist()
    assert ids[: len(expected)] == expected and set(ids[len(expected) :]) <= {9}
    assert [row.sequence_id for row in sequences] == list(range(len(sequences)))
    assert {row.n_tokens for row in sequences[:-1]} == {100}
    assert [
        (boundary.doc_id, boundary.offset) for boundary in sequences[0].boundaries[:3]
    ] == [(1, 0), (2, 1), (None, 2)]


@pytest.mark.parametrize(("count", "padded"), [(3, 8), (4, 4)])
def test_pads_short_sequence_unless_length_is_power_of_two(spark, count, padded):
    (sequence,) = assemble_sequences(
        pack_documents(
            documents(spark, [(n, "") for n in range(count)]), TOKENIZER_PATH, 8
        ),
        8,
    ).collect()
    assert np.frombuffer(sequence.ids, "<u4").tolist() == [1] * count + [0] * (
        padded - count
    )


def test_handles_empty_input(spark):
    assert pack_documents(documents(spark, []), TOKENIZER_PATH).collect() == []


def test_sample_documents_fill_sequences_without_gaps(spark, sample_dir):
    tokens_by_doc = {
        doc_id: np.array([*reference_token_ids(text), 1], "<u4")
        for doc_id, text in load_sample_texts(spark, sample_dir)
    }
    position, packed_counts = 0, defaultdict(int)
    for piece in (
        packed_pieces(spark, sample_dir).orderBy("sequence_id", "offset").collect()
    ):
        assert (piece.sequence_id, piece.offset) == divmod(
            position, 2048
        ) and piece.offset + piece.length <= 2048
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(tokens_by_doc[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(
            tokens_by_doc[piece.doc_id][piece.start : piece.start + piece.length]
        )
        position += piece.length
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
