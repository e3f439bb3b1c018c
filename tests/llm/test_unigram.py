"""Test unigram encoding with round trips, exhaustive search and a SentencePiece model using the same scores."""

import random
import struct

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from deskpulse.llm.double_array import build_trie
from deskpulse.llm.queries import (
    PIECE_MODEL_FILE,
    document_pieces,
    resolve_tokenizer_path,
)
from deskpulse.llm.unigram import build_model, decode, encode, load_model
from tests.checks import assert_rows_equal
from tests.llm.corpora import documents, make_prose, load_sample_texts

MODEL = load_model(resolve_tokenizer_path(PIECE_MODEL_FILE))
BYTE_PIECES = [(f"<0x{byte:02X}>", 0.0) for byte in range(256)]
SCORED_PIECES = st.dictionaries(
    st.text("ab", min_size=2, max_size=4), st.integers(-9, -1)
)


def field(field_number, payload):
    """Encode a length-delimited protobuf field. The payload must be shorter than 128 bytes."""
    return bytes([field_number << 3 | 2, len(payload)]) + payload


def write_unigram_model(path):
    """Write the sample vocabulary as a unigram model with byte fallback, no normalization and random scores."""
    processor = sentencepiece.SentencePieceProcessor(
        model_file=resolve_tokenizer_path(PIECE_MODEL_FILE)
    )
    rng = random.Random(0)
    pieces = []
    for piece_id in range(processor.get_piece_size()):
        type_predicates = {
            2: processor.is_unknown,
            3: processor.is_control,
            6: processor.is_byte,
        }
        piece_type = next(
            (
                code
                for code, predicate in type_predicates.items()
                if predicate(piece_id)
            ),
            1,
        )
        score = struct.pack("<f", -rng.randrange(4096, 16384) / 1024)
        pieces.append(
            field(
                1,
                field(1, processor.id_to_piece(piece_id).encode())
                + b"\x15"
                + score
                + bytes([0x18, piece_type]),
            )
        )
    trainer_spec = field(2, b"\x18\x01\x98\x02\x01")
    normalizer_spec = field(3, field(1, b"identity") + b"\x20\x00")
    path.write_bytes(b"".join(pieces) + trainer_spec + normalizer_spec)
    return str(path)


@settings(deadline=None, database=None)
@given(st.sets(st.binary(min_size=1, max_size=3), max_size=40))
def test_trie_search_matches_brute_force(keys):
    key_to_id = {key: key_id for key_id, key in enumerate(keys)}
    data = b"".join(keys)
    matches = build_trie(key_to_id).matches(
        np.frombuffer(data, np.uint8), np.full(len(data), len(data))
    )
    actual = {
        (start, size, key_id)
        for size, starts, key_ids in matches
        for start, key_id in zip(starts, key_ids, strict=True)
    }
    assert actual == {
        (pos, len(key), key_to_id[key])
        for key in keys
        for pos in range(len(data))
        if data.startswith(key, pos)
    }


@settings(deadline=None, database=None)
@given(st.lists(st.text() | st.text(" \n\t▁ab語🙂\x00"), max_size=4))
def test_arbitrary_text_round_trips(texts):
    assert MODEL.decode(MODEL.encode(pa.array(texts, pa.string()))).to_pylist() == texts


@settings(deadline=None, database=None)
@given(SCORED_PIECES, st.text("ab", min_size=1, max_size=9))
def test_selects_highest_scoring_segmentation(scores, text):
    scores |= {"▁": -1, "a": -4, "b": -5}
    model = build_model([*BYTE_PIECES, *scores.items()])

    def get_best_score(suffix):
        totals = (
            score + get_best_score(suffix[len(piece) :])
            for piece, score in scores.items()
            if suffix.startswith(piece)
        )
        return max(totals, default=0)

    assert model.scores[
        model.encode(pa.array([text]))[0].as_py()
    ].sum() == get_best_score(f"▁{text}")


def test_tie_break_prefers_longer_last_piece():
    model = build_model([*BYTE_PIECES, ("▁", -1), ("a", -1), ("aa", -2)])
    assert model.encode(pa.array(["aaaé"])).to_pylist() == [[256, 257, 258, 0xC3, 0xA9]]


def test_token_ids_match_sentencepiece_for_unigram_model(spark, sample_dir, tmp_path):
    path = write_unigram_model(tmp_path / "unigram.model")
    # SentencePiece sums scores in single precision, which is exact only for short texts.
    texts = [
        text for _, text in load_sample_texts(spark, sample_dir) if len(text) < 1500
    ] + ["  two  spaces \n𓀀 ", "\t"]
    expected = sentencepiece.SentencePieceProcessor(path).encode(texts)
    assert load_model(path).encode(pa.array(texts)).to_pylist() == expected


def test_decodes_null_control_and_invalid_token_ids():
    ids = pa.array(
        [None, [], [1, 2], [-1], [None, 99_999], [MODEL.byte_ids[0xC3]]],
        pa.list_(pa.int32()),
    )
    assert MODEL.decode(ids).to_pylist() == ["", "", "", "⁇ ", "⁇  ⁇ ", "�"]


def test_rejects_model_without_byte_pieces():
    with pytest.raises(ValueError, match="no byte piece"):
        build_model([("a", -1.0)])


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, " x"),
        (3, "twice"),
        (3, "twice"),
        (4, make_prose(1, 50_000)),
        (5, "ab" * 5000),
    ]
    result = decode(encode(documents(spark, rows, "ids"), MODEL), MODEL).collect()
    assert_rows_equal(
        [row[:2] for row in result], [(doc_id, text or "") for doc_id, text in rows]
    )
    assert [row.ids for row in result if row.doc_id in (1, 2)] == [[], []]
    assert encode(documents(spark, []), MODEL).collect() == []


def test_sample_documents_round_trip(spark, sample_dir):
    assert document_pieces(spark, sample_dir).groupBy(
        "round_trip"
    ).count().collect() == [(True, 1000)]
