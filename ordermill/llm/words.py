"""Vectorized word tokenization, hashing and ID encoding for batches of texts."""

from collections import defaultdict
from collections.abc import Sequence
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ordermill.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    ranges,
    flatten_texts,
)

WHITESPACE_BYTES = b" \t\n\v\f\r"

_NOT_WHITESPACE = np.array([byte not in WHITESPACE_BYTES for byte in range(256)])
_NOT_PUNCTUATION = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
_NON_ASCII_PUNCTUATION = r"[^\x00-\x7f\pL\pM\pN]"
_LOW_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIER_1
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIER_2
    return values ^ (values >> 31)


def hash_ngrams(hashes: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """Hash the values at the given offsets from each position, zero-padding past the end."""
    padded = np.concatenate([hashes, np.zeros(max(offsets), np.uint64)])
    ngram_hashes = np.zeros(len(hashes), np.uint64)
    for offset in offsets:
        ngram_hashes *= _GOLDEN_GAMMA
        ngram_hashes += padded[offset : offset + len(hashes)]
    return mix64(ngram_hashes)


class Words:
    """A batch of texts tokenized into words, split on ASCII whitespace by default.

    Word `i` is `data[starts[i]:ends[i]]`. Text `t` begins at byte `text_starts[t]` and contains
    `counts[t]` words, indexed from `bounds[t]` to `bounds[t + 1]` (exclusive).
    """

    def __init__(self, texts: pa.Array, is_word_byte: np.ndarray = _NOT_WHITESPACE):
        space_terminated = pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
        self.data, self.text_starts = flatten_texts(space_terminated)
        boundaries = np.flatnonzero(np.diff(is_word_byte[self.data], prepend=False))
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    @classmethod
    def plain(cls, texts: pa.Array) -> "Words":
        """Tokenize texts into lowercase runs of Unicode letters and digits."""
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(texts), _NON_ASCII_PUNCTUATION, " "
        )
        return cls(normalized, _NOT_PUNCTUATION)

    def __len__(self) -> int:
        return len(self.starts)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def room(self) -> np.ndarray:
        """Return the number of words remaining in the text at each word, including that word."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self))

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word by summing the hashes of its 8-byte chunks."""
        lengths = self.ends - self.starts
        chunk_counts = (lengths + 7) >> 3
        chunk_indices = ranges(0, chunk_counts)
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        chunks = uint64_view[np.repeat(self.starts, chunk_counts) + 8 * chunk_indices]
        offsets = lengths_to_offsets(chunk_counts)
        chunks[offsets[1:] - 1] &= _LOW_BYTE_MASKS[lengths - 8 * (chunk_counts - 1)]
        sums = np.add.reduceat(
            mix64(chunks + chunk_indices.view(np.uint64) * _GOLDEN_GAMMA), offsets[:-1]
        )
        return sums + lengths.view(np.uint64)

    def spelled(self) -> pa.Array:
        """Return the words as a binary array, each with one trailing space."""
        lengths = self.ends - self.starts + 1
        data = self.data[ranges(self.starts, lengths)]
        offsets = lengths_to_offsets(lengths)
        data[offsets[1:] - 1] = ord(" ")
        return to_binary_array(data, offsets)


class WordEncoding(NamedTuple):
    """Word IDs for a batch. IDs below `known` are unchanged; the `new` words get the next IDs."""

    numbers: np.ndarray
    known: int
    new: pa.Array


class Lexicon:
    """Assigns IDs to words in order of first appearance, so per-word results can be cached.

    Once it exceeds `capacity` bytes, it evicts the newer half of its words, which tend to be rarer.
    """

    def __init__(self, capacity: float = 3 << 20):
        self.capacity, self.size = capacity, 0
        self.numbers: defaultdict[bytes, int] = defaultdict()

    def number(self, words: pa.Array) -> WordEncoding:
        """Encode a binary array of words as IDs."""
        while self.size > self.capacity:
            evicted = (
                self.numbers.popitem() for _ in range((len(self.numbers) + 1) // 2)
            )
            self.size -= sum(len(word) for word, _ in evicted)
        num_known = len(self.numbers)
        encoded = words.dictionary_encode()
        self.numbers.default_factory = count(num_known).__next__
        unique_words = encoded.dictionary.to_numpy(zero_copy_only=False)
        word_ids = np.fromiter(
            map(self.numbers.__getitem__, unique_words), np.int32, len(unique_words)
        )
        new_words = encoded.dictionary.filter(word_ids >= num_known)
        self.size += new_words.total_values_length
        return WordEncoding(word_ids[encoded.indices.to_numpy()], num_known, new_words)
