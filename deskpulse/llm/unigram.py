"""SentencePiece unigram encoding (Viterbi search) and decoding. Based on Kudo, "Subword regularization" (2018).

Text is not normalized, so the round trip is lossless. Spaces map to the space marker, and one is prepended to each
text. Anything the vocabulary does not cover uses byte fallback, including a literal marker character.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from deskpulse.llm.arrays import (
    to_binary_array,
    changes,
    iter_chunks,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
    lengths_to_row_indices,
)
from deskpulse.llm.double_array import DoubleArrayTrie, build_trie
from deskpulse.llm.runtime import limit_arrow_batch_size
from deskpulse.llm.words import split_preserving_whitespace

# SentencePiece's space marker, text for unknown ids, and unknown-character penalty relative to the lowest piece score.
SPACE_MARKER = "▁"
UNKNOWN_TEXT = " ⁇ "
UNKNOWN_PENALTY = 10.0

_LATTICE_BYTES = 128 << 10
_DECODED_IDS = 256 << 10


class UnigramModel(NamedTuple):
    """A unigram tokenizer: the piece trie, each id's log score and decoded bytes, and the byte fallback ids."""

    trie: DoubleArrayTrie
    scores: np.ndarray
    surfaces: list[bytes]
    byte_ids: np.ndarray

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's most likely token ids. Pieces never span words, so each distinct word is encoded once."""
        texts = pc.fill_null(texts.cast(pa.string()), "")
        words = split_preserving_whitespace(
            pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_join_element_wise("", texts, " ")
            )
        )
        sizes = pc.binary_length(words.distinct).to_numpy()
        encoded = [
            self._best_paths(*flatten_bytes(words.distinct[chunk]))
            for chunk in iter_chunks(sizes, _LATTICE_BYTES)
        ]
        return to_list_array(
            *words.spelled(
                pa.chunked_array(encoded, pa.list_(pa.int32())).combine_chunks()
            )
        )

    def _best_paths(self, data: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Run a vectorized Viterbi search over a batch of word lattices. A word of n bytes has n + 1 nodes."""
        word_indices = lengths_to_row_indices(np.diff(offsets))
        matches = [
            (1, np.arange(len(data)), self.byte_ids[data]),
            *self.trie.matches(data, offsets[1:][word_indices]),
        ]
        starts, ids = (
            np.concatenate([match[field] for match in matches]) for field in (1, 2)
        )
        lengths = np.repeat(
            [match[0] for match in matches], [len(match[1]) for match in matches]
        )
        ends_in_word = starts + lengths - offsets[word_indices[starts]]
        order = np.argsort(
            ends_in_word.astype(np.min_scalar_type(ends_in_word.max())), kind="stable"
        )
        sources = (starts + word_indices[starts])[order]
        ids = ids[order]
        targets = sources + lengths[order]
        scores = self.scores[ids]

        node_offsets = offsets + np.arange(len(offsets))
        best_scores = np.full(node_offsets[-1], -np.inf)
        backpointers = np.full(node_offsets[-1], -1)
        best_scores[node_offsets[:-1]] = 0
        step_offsets = [
            *np.flatnonzero(changes(ends_in_word[order])).tolist(),
            len(order),
        ]
        for low, high in zip(step_offsets, step_offsets[1:], strict=False):
            path_scores = best_scores[sources[low:high]] + scores[low:high]
            nodes = targets[low:high]
            np.maximum.at(best_scores, nodes, path_scores)
            best_edges = np.flatnonzero(path_scores == best_scores[nodes])
            np.maximum.at(backpointers, nodes[best_edges], low + best_edges)

        on_path = np.zeros(len(best_scores), bool)
        nodes = node_offsets[1:] - 1
        while len(nodes):
            on_path[nodes] = True
            nodes = sources[backpointers[nodes]]
            nodes = nodes[backpointers[nodes] >= 0]
        return to_list_array(
            ids[backpointers[on_path]], lengths_to_offsets(on_path)[node_offsets]
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        surfaces = pa.array([*self.surfaces, UNKNOWN_TEXT.encode()])
        unknown_id = len(self.surfaces)
        counts = pc.fill_null(pc.list_value_length(ids), 0).to_numpy()
        texts = []
        for chunk in iter_chunks(counts, _DECODED_IDS):
            flat_ids = pc.fill_null(ids[chunk].flatten(), unknown_id).to_numpy()
            data, offsets = flatten_bytes(
                surfaces.take(
                    np.where(
                        (flat_ids >= 0) & (flat_ids < unknown_id), flat_ids, unknown_id
                    )
                )
            )
            byte_strings = to_binary_array(
                data, offsets[lengths_to_offsets(counts[chunk])]
            ).to_pylist()
            texts += [
                text.removeprefix(b" ").decode(errors="replace")
                for text in byte_strings
            ]
        return pa.array(texts, pa.string())


def build_model(
    pieces: Sequence[tuple[str, float]],
    control_ids: Sequence[int] = (),
    unknown_id: int = -1,
) -> UnigramModel:
    """Build a model from (piece, log score) pairs in id order, which must include `<0x00>` to `<0xFF>`.

    Encoding never emits `control_ids`, such as the BOS and EOS tokens, or `unknown_id`.
    """
    piece_to_id = {piece: piece_id for piece_id, (piece, _) in enumerate(pieces)}
    try:
        byte_ids = [piece_to_id[f"<0x{byte:02X}>"] for byte in range(256)]
    except KeyError as exc:
        raise ValueError(f"The model has no byte piece {exc}") from None
    special_surfaces = {
        piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_ids)
    }
    special_surfaces |= dict.fromkeys(control_ids, b"") | {
        unknown_id: UNKNOWN_TEXT.encode()
    }
    surfaces = [
        special_surfaces.get(piece_id, piece.replace(SPACE_MARKER, " ").encode())
        for piece_id, (piece, _) in enumerate(pieces)
    ]
    normal_pieces = {
        surface: piece_id
        for piece_id, surface in enumerate(surfaces)
        if piece_id not in special_surfaces
    }
    if any(b" " in surface.lstrip() for surface in normal_pieces):
        raise ValueError("Pieces that span several words are not supported")

    scores = np.array([score for _, score in pieces], np.float64)
    penalty = scores[list(normal_pieces.values())].min(initial=0) - UNKNOWN_PENALTY
    # Apply the penalty once per character, on its UTF-8 leading byte.
    scores[byte_ids] = [0 if 0x80 <= byte < 0xC0 else penalty for byte in range(256)]
    return UnigramModel(
        build_trie(normal_pieces), scores, surfaces, np.array(byte_ids, np.int32)
    )


def load_model(path: str) -> UnigramModel:
    """Load a SentencePiece model with byte fallback from a file on the driver.

    BPE models store integer ranks instead of log probabilities. For these, the probability of the piece with id `n`
    is assumed to be proportional to `1 / (n + 1)`, following Zipf's law.
    """
    processor = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = list(range(processor.get_piece_size()))
    scores = processor.get_score(ids)
    if all(score.is_integer() for score in scores):
        total_weight = sum(1 / (piece_id + 1) for piece_id in ids)
        scores = [-math.log((piece_id + 1) * total_weight) for piece_id in ids]
    control_ids = [
        piece_id
        for piece_id in ids
        if processor.is_control(piece_id) or processor.is_unused(piece_id)
    ]
    return build_model(
        list(zip(processor.id_to_piece(ids), scores, strict=True)),
        control_ids,
        processor.unk_id(),
    )


def encode(
    df: DataFrame, model: UnigramModel, source: str = "text", target: str = "ids"
) -> DataFrame:
    """Add or replace `target` with the token ids of the full text in `source`, without a shuffle.

    Null and empty texts produce empty arrays. Ties between paths are broken in favour of the longer last piece. Each
    row is encoded independently of other rows and columns, and an empty input produces an empty output.
    """
    limit_arrow_batch_size(df.sparkSession)

    @arrow_udf("array<int>")
    def encode_batch(texts: pa.Array) -> pa.Array:
        return model.encode(texts)

    return df.withColumn(target, encode_batch.asNondeterministic()(source))


def decode(
    df: DataFrame, model: UnigramModel, source: str = "ids", target: str = "text"
) -> DataFrame:
    """Add or replace `target` with the text decoded from the token ids in `source`.

    A null list decodes to an empty string, null or out-of-vocabulary ids to `UNKNOWN_TEXT`, and byte pieces that are
    not valid UTF-8 to U+FFFD.
    """
    limit_arrow_batch_size(df.sparkSession)

    @arrow_udf("string")
    def decode_batch(ids: pa.Array) -> pa.Array:
        return model.decode(ids)

    return df.withColumn(target, decode_batch.asNondeterministic()(source))
