"""Batch tokenization with publicly available tokenizers.

Both tokenizer types have boundaries that they never merge across, regardless of context. Texts are
split into pre-tokens at these boundaries, so only the distinct pre-tokens need to be encoded.
The tokenizer file is read on the driver and serialized with the tasks.
"""

from __future__ import annotations

import json
import os
import string
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from stowline.llm.arrays import (
    is_utf8_continuation,
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    batch_slices,
    sliding_int_view,
)
from stowline.llm.merges import MergeRules
from stowline.llm.tasks import MemoCache

# In UTF-8, the second-to-last byte of every non-ASCII whitespace character is one of these.
_WIDE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xC2]

# Latin, Greek and Cyrillic words, which the byte-level regex never splits in any Unicode version.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ȳΑ-ΡΣ-ώЀ-ҁ]+$"
_MAX_PLAIN_WORD_LENGTH = 40

_ALPHANUMERIC = string.ascii_letters + string.digits
_PIECE_SPACE = "\N{LOWER ONE EIGHTH BLOCK}"


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def load_tokenizer(path: str | Path) -> ByteLevelBpe | PieceBpe:
    """Load a ``tokenizers`` .json file or a ``sentencepiece`` .model file."""
    kind = ByteLevelBpe if Path(path).suffix == ".json" else PieceBpe
    return _get_cached_tokenizer(kind, Path(path).read_bytes())


class ByteLevelBpe:
    """A byte-level BPE tokenizer. Texts and ids are represented as flat arrays with offsets."""

    def __init__(self, definition: bytes) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        config = json.loads(definition)
        added_tokens = _plain_added_tokens(config)
        model = config["model"]
        self._definition = definition
        self._library = Tokenizer.from_buffer(definition)
        self._library.no_truncation()
        self._library.no_padding()
        self._token_bytes = _token_bytes(self._library.get_vocab())
        self.token_lengths = pc.binary_length(self._token_bytes).to_numpy()
        self._ids_of = MemoCache(self._encode_pre_tokens)
        byte_ids = pc.index_in(
            to_binary_array(np.uint8(range(256)), np.arange(257)), self._token_bytes
        )
        self._rules = MergeRules(
            model["vocab"], model["merges"], byte_ids.fill_null(-1).to_numpy()
        )
        self._merges_suffice = not (
            model.get("ignore_merges") or any(map(bytes.isalpha, added_tokens))
        )

        # It is safe to split before whitespace, and between a letter or digit and punctuation.
        self._cuts = np.zeros((256, 256), bool)
        whitespace, punctuation, alphanumeric = (
            list(text.encode())
            for text in (string.whitespace, string.punctuation, _ALPHANUMERIC)
        )
        self._cuts[np.ix_(range(33, 256), whitespace)] = self._cuts[
            np.ix_(alphanumeric, punctuation)
        ] = True
        for token in added_tokens:
            self._cuts[list(token[:-1]), list(token[1:])] = False

    def __reduce__(self) -> tuple:
        return _get_cached_tokenizer, (ByteLevelBpe, self._definition)

    def safe_cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return split positions whose two sides encode independently, including ``offsets``."""
        boundaries = _byte_pair_boundaries(self._cuts, data)
        boundaries[2:] &= ~np.isin(data[:-1], _WIDE_SPACE_BYTES, kind="sort")
        boundaries[offsets] = True
        return np.flatnonzero(boundaries)

    def pre_tokens(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the pre-tokens of all texts and per-text offsets."""
        data, offsets = flatten_bytes(texts)
        boundaries = self.safe_cuts(data, offsets)
        return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)

    def count(self, pre_tokens: pa.Array) -> list[int]:
        """Count the tokens in each pre-token."""
        return [
            len(ids) // 4 for ids in self._encode_pre_tokens(pre_tokens.to_pylist())
        ]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the int32 token ids of all texts and per-text offsets.

        No special tokens are added, and null texts are treated as empty.
        """
        pre_tokens, offsets = self.pre_tokens(texts)
        encodings, indices = self._ids_of(pre_tokens)
        ids, id_offsets = flatten_bytes(
            pa.array(encodings, pa.large_binary()).take(indices)
        )
        return ids.view("<i4"), id_offsets[offsets] // 4

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode each row of token ids, replacing invalid UTF-8 with U+FFFD."""
        in_vocab = (ids >= 0) & (ids < len(self._token_bytes))
        data, token_offsets = flatten_bytes(
            self._token_bytes.take(pa.array(ids, mask=~in_vocab))
        )
        texts = to_binary_array(data, token_offsets[offsets]).to_pylist()
        return [text.decode(errors="replace") for text in texts]

    def _encode_pre_tokens(self, pre_tokens: list[bytes]) -> list[bytes]:
        """Encode short plain words with the merge rules; fall back to the library for the rest."""
        texts = pa.array(pre_tokens, pa.large_string())
        is_short = pc.less_equal(pc.binary_length(texts), _MAX_PLAIN_WORD_LENGTH)
        is_plain = pc.and_(
            is_short, pc.match_substring_regex(texts, _PLAIN_WORD_PATTERN)
        )
        is_plain = is_plain.to_numpy(zero_copy_only=False) & self._merges_suffice
        plain_ids = to_binary_array(
            *self._rules.encode(*flatten_bytes(texts.filter(is_plain)))
        )
        fallback_ids = self._encode_by_library(
            [pre_tokens[i] for i in np.flatnonzero(~is_plain)]
        )
        encodings = np.empty(len(pre_tokens), object)
        encodings[is_plain] = plain_ids.to_numpy(zero_copy_only=False)
        encodings[~is_plain] = np.array(fallback_ids, object)
        return encodings.tolist()

    def _encode_by_library(self, pre_tokens: list[bytes]) -> list[bytes]:
        """Encode each batch of pre-tokens as one sequence, then split the ids by token lengths."""
        lengths = np.fromiter(map(len, pre_tokens), int)
        encodings = []
        for batch_slice in batch_slices(lengths, 2**14):
            words = [pre_token.decode() for pre_token in pre_tokens[batch_slice]]
            (encoding,) = self._library.encode_batch_fast(
                [words], True, add_special_tokens=False
            )
            ids = np.array(encoding.ids, "<i4")
            id_offsets = np.searchsorted(
                lengths_to_offsets(self.token_lengths[ids]),
                lengths_to_offsets(lengths[batch_slice]),
            )
            encodings += (
                to_binary_array(ids, id_offsets).to_numpy(zero_copy_only=False).tolist()
            )
        return encodings


class PieceBpe:
    """A SentencePiece tokenizer with byte fallback.

    The model's normalizer must only escape spaces and add a leading one (the dummy prefix).
    """

    # No piece contains a newline, so text after one is encoded independently, with no dummy prefix.
    _BARRIER = b"\n"

    def __init__(self, definition: bytes) -> None:
        self._definition = definition
        self._library = processor = SentencePieceProcessor(model_proto=definition)
        self._cuts = np.tile(~is_utf8_continuation(np.arange(256)), (256, 1))
        # It is safe to split between two characters that are never adjacent within a piece.
        for piece_id in range(processor.get_piece_size()):
            if not (processor.is_byte(piece_id) or processor.is_control(piece_id)):
                piece = (
                    processor.id_to_piece(piece_id).replace(_PIECE_SPACE, " ").encode()
                )
                self._cuts[list(piece[:-1]), list(piece[1:])] = False
        probe = " A\t\N{LATIN SMALL LIGATURE FI}  e\N{COMBINING ACUTE ACCENT} "
        if not (
            processor.normalize(probe) == f" {probe}".replace(" ", _PIECE_SPACE)
            and processor.is_byte(processor.piece_to_id("<0x0A>"))
            and self._cuts[self._BARRIER[0], :128].all()
        ):
            raise ValueError(
                "the model must leave text unchanged and fall back on bytes"
            )
        self._barrier_pieces = len(processor.encode(self._BARRIER))

    def __reduce__(self) -> tuple:
        return _get_cached_tokenizer, (PieceBpe, self._definition)

    def pre_tokens(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the pre-tokens and per-text offsets. Null and empty texts have no pre-tokens."""
        texts = pc.replace_substring(texts.cast(pa.binary()), _PIECE_SPACE, " ")
        prefixed = pc.binary_join_element_wise(b"", texts, b" ")
        data, offsets = flatten_bytes(pc.if_else(pc.equal(texts, b""), texts, prefixed))
        boundaries = _byte_pair_boundaries(self._cuts, data)
        boundaries[offsets] = True
        boundaries = np.flatnonzero(boundaries)
        return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)

    def count(self, pre_tokens: pa.Array) -> list[int]:
        """Count the pieces in each pre-token."""
        encode = self._library.encode
        separator = self._BARRIER
        lengths = (
            len(encode(separator + pre_token)) for pre_token in pre_tokens.to_pylist()
        )
        return [length - self._barrier_pieces for length in lengths]


@lru_cache(maxsize=2)
def _get_cached_tokenizer(kind: type, definition: bytes) -> ByteLevelBpe | PieceBpe:
    return kind(definition)


def _byte_pair_boundaries(split_table: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Return a mask over positions 0 to ``len(data)`` of ``split_table[prev_byte, next_byte]``."""
    boundaries = np.zeros(len(data) + 1, bool)
    boundaries[1:-1] = split_table.T.ravel()[sliding_int_view(data, "<u2")]
    return boundaries


def _plain_added_tokens(definition: dict) -> list[bytes]:
    """Validate that raw text is split by the standard byte-level regex; return the added tokens."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    added_tokens = definition["added_tokens"]
    if (
        definition["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token[option]
            for token in added_tokens
            for option in ("lstrip", "rstrip", "single_word")
        )
        or not all(
            "!" <= char <= "~" for token in added_tokens for char in token["content"]
        )
    ):
        raise ValueError(
            "the tokenizer must be a byte-level BPE that leaves text unchanged"
        )
    return [token["content"].encode() for token in added_tokens]


def _token_bytes(vocabulary: dict[str, int]) -> pa.Array:
    """Return the raw bytes of each token, indexed by token id.

    The vocabulary stores visible Latin-1 bytes as themselves and the rest from U+0100 upwards.
    """
    visible_bytes = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != 32
    ]
    byte_decoder = dict(
        enumerate(sorted(set(range(256)) - set(visible_bytes)), start=256)
    )
    id_to_bytes = [b""] * (max(vocabulary.values()) + 1)
    for token, token_id in vocabulary.items():
        id_to_bytes[token_id] = token.translate(byte_decoder).encode("latin-1")
    return pa.array(id_to_bytes, pa.large_binary())
