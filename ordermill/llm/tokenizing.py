"""Tokenize Arrow arrays with the `tokenizers` library."""

import os
from itertools import pairwise
from operator import itemgetter
from pathlib import Path
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from ordermill.errors import ConfigurationError
from ordermill.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    ranges,
    flatten_texts,
)
from ordermill.llm.words import WHITESPACE_BYTES, Lexicon

PIECES_PER_CALL = 256

_BYTES = np.arange(256)
_IS_WHITESPACE = np.isin(_BYTES, list(WHITESPACE_BYTES))
_IS_VISIBLE = (_BYTES > 0x20) & (_BYTES < 0x7F)
_IS_LETTER = np.isin(_BYTES, list(ascii_letters.encode()))
_IS_PUNCTUATION = np.isin(
    _BYTES, [ord(char) for char in punctuation if char not in "'_"]
)
# In UTF-8, non-ASCII whitespace starts with 0xC2, 0xE1, 0xE2 or 0xE3.
_STARTS_VISIBLE = _IS_VISIBLE | ((_BYTES > 0xC2) & ~np.isin(_BYTES, [0xE1, 0xE2, 0xE3]))
# Lookup table of whether there is a word boundary between two consecutive bytes.
_ENDS_WORD = np.outer(_IS_VISIBLE, _IS_WHITESPACE) | np.outer(
    _IS_LETTER, _IS_PUNCTUATION
)

_PROBE_TEXT = "It's one of the  12 34 e-mails, i.e. f(x).\n\nÜber a,\r\n\tb ?\n  c\u00a0 d 日本 \n"


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ConfigurationError(
            f"name the folder that holds {name}, or set TOKENIZER_DIR"
        )
    return str(Path(folder) / name)


class BatchEncoder:
    """Encoder that caches token ids per distinct word while matching whole-text tokenization.

    Texts are split where a word is followed by whitespace or punctuation. Splitting is disabled if
    a probe text shows that the tokenizer merges across these boundaries. Special token strings are
    encoded as plain text, so documents cannot inject special tokens.
    """

    def __init__(self, tokenizer_json: str, max_cache_bytes: int = 12 << 20):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.post_processor = None
        self.pieces = Lexicon(max_cache_bytes)
        self.ids = np.zeros(0, np.int32)
        self.bounds = np.zeros(1, np.int64)
        self.cuts_words = True
        expected_ids = self.tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        self.cuts_words = (
            self.encode(pa.array([_PROBE_TEXT]))[0].tolist() == expected_ids
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts, returning the concatenated token ids and per-text offsets."""
        data, text_offsets = flatten_texts(texts)
        split_offsets = self._cuts(data, text_offsets)
        piece_indices, n_cached, new_pieces = self.pieces.number(
            to_binary_array(data, split_offsets)
        )
        new_ids, new_offsets = self._encode_pieces(new_pieces)
        self.ids = np.concatenate([self.ids[: self.bounds[n_cached]], new_ids])
        self.bounds = np.concatenate(
            [self.bounds[:n_cached], self.bounds[n_cached] + new_offsets]
        )
        starts = self.bounds[piece_indices]
        lengths = self.bounds[piece_indices + 1] - starts
        offsets = lengths_to_offsets(lengths)[
            np.searchsorted(split_offsets, text_offsets)
        ]
        return self.ids[ranges(starts, lengths)], offsets

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.cuts_words:
            is_boundary[1:-1] = _ENDS_WORD.take(
                data[:-1].astype(np.uint16) << 8 | data[1:]
            )
            is_boundary |= _space_before_word_mask(data)
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode pieces, concatenating them where possible to reduce per-call tokenizer overhead.

        A space followed by a word always starts a new token, so it is safe to concatenate there.
        Character offsets map the tokens back to their pieces.
        """
        data, byte_offsets = flatten_texts(pieces)
        text = data.tobytes().decode()
        char_offsets = lengths_to_offsets((data & 0xC0) != 0x80)[byte_offsets]
        can_concat = _space_before_word_mask(data)[byte_offsets] & self.cuts_words
        can_concat[:-1] &= np.diff(byte_offsets) > 1
        can_concat[::PIECES_PER_CALL] = False
        chunk_offsets = char_offsets[~can_concat]
        ids = []
        token_offsets = []
        token_counts = []
        for start, end in pairwise(chunk_offsets.tolist()):
            encoding = self.tokenizer.encode(text[start:end], add_special_tokens=False)
            ids += encoding.ids
            token_offsets += map(itemgetter(0), encoding.offsets)
            token_counts.append(len(encoding))
        token_starts = np.repeat(chunk_offsets[:-1], token_counts) + np.array(
            token_offsets, np.int64
        )
        return np.array(ids, np.int32), np.searchsorted(token_starts, char_offsets)


def _space_before_word_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of length `len(data) + 1` marking spaces followed by a visible character."""
    mask = np.zeros(len(data) + 1, bool)
    mask[:-2] = (data[:-1] == ord(" ")) & _STARTS_VISIBLE.take(data[1:])
    return mask
