"""Batch-encode texts into token ids using a byte-level BPE file from the `tokenizers` library."""

import json
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from deskpulse.llm.arrays import flatten_bytes, to_list_array, lengths_to_offsets
from deskpulse.llm.words import split_preserving_whitespace

Encoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

# Pre-tokenization pattern for byte-level BPE. No match spans a visible character followed by a space.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A space, then Latin text ending in a visible character. These words can be concatenated without changing their tokens.
_PLAIN_WORD_PATTERN = r"^ [\x{0A}\x{20}-\x{24F}]*[\x{21}-\x{7E}\x{A1}-\x{24F}]$"
_PLAIN_BYTES = 256


@dataclass(frozen=True)
class ByteBpe:
    """A tokenizer's JSON definition and its token bytes, indexed by token id."""

    definition: str
    tokens: list[bytes]

    @classmethod
    def load(cls, path: str) -> "ByteBpe":
        """Load a tokenizer file on the driver. Its token ids must follow merge order."""
        definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        vocabulary = config["model"]["vocab"]
        if (
            config["normalizer"]
            or pre_tokenizer.get("add_prefix_space", True)
            or not pre_tokenizer.get("use_regex")
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE")
        merge_ids = [
            vocabulary["".join(merge).replace(" ", "")]
            for merge in config["model"]["merges"]
        ]
        if merge_ids != list(range(256, 256 + len(merge_ids))):
            raise ValueError(f"The ids of {path} do not follow its merges")

        # The file stores visible bytes as their Latin-1 characters and maps the rest to code points starting at U+0100.
        remapped_bytes = [
            byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
        ]
        unicode_to_byte = dict(enumerate(remapped_bytes, 0x100))
        tokens = sorted(vocabulary, key=vocabulary.get)[: 256 + len(merge_ids)]
        return cls(
            definition,
            [token.translate(unicode_to_byte).encode("latin-1") for token in tokens],
        )

    def encoder(self) -> Encoder:
        """Build a function that encodes texts into flat token ids and row offsets.

        Nulls are treated as empty and special tokens as ordinary text. Each distinct word in a batch is encoded once.
        Short Latin words, which both libraries tokenize identically, use `tiktoken` because it is several times faster.
        """
        fallback_tokenizer = Tokenizer.from_str(self.definition)
        fallback_tokenizer.encode_special_tokens = True
        fallback_tokenizer.no_truncation()
        fallback_tokenizer.no_padding()
        ranks = {token: rank for rank, token in enumerate(self.tokens)}
        fast_tokenizer = tiktoken.Encoding(
            "byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        token_lengths = np.array([len(token) for token in self.tokens])

        def encode_plain(words: pa.Array) -> pa.Array:
            data, offsets = flatten_bytes(words)
            ids = fast_tokenizer.encode_to_numpy(
                data.tobytes().decode(), disallowed_special=()
            ).astype(np.int32)
            return to_list_array(
                ids, np.searchsorted(lengths_to_offsets(token_lengths[ids]), offsets)
            )

        def encode_fallback(words: pa.Array) -> pa.Array:
            ids = [
                fallback_tokenizer.encode(word, add_special_tokens=False).ids
                for word in words.to_pylist()
            ]
            return pa.array(ids, pa.list_(pa.int32()))

        def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            words = split_preserving_whitespace(texts)
            unique = words.distinct.cast(pa.string())
            is_plain = pc.match_substring_regex(unique, _PLAIN_WORD_PATTERN).to_numpy(
                False
            )
            is_plain &= pc.binary_length(unique).to_numpy() <= _PLAIN_BYTES
            ids = pa.concat_arrays(
                [
                    encode_plain(unique.filter(is_plain)),
                    encode_fallback(unique.filter(~is_plain)),
                ]
            )
            indices = (
                np.where(
                    is_plain, np.cumsum(is_plain), is_plain.sum() + np.cumsum(~is_plain)
                )
                - 1
            )
            return words.spelled(ids.take(indices))

        return encode
