"""Task-local operations for a sparse, word-level suffix array.

A *window* is a sequence of `min_words` words, and its *heads* are the shorter n-grams inside it.
The head with the smallest hash is its minimiser. Identical windows select the same head at the same
offset, and adjacent windows usually share one, so sampling suffixes at minimisers keeps few of them
but still finds every duplicate window. Each suffix stores only the left and right context needed
for the windows it covers.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_128_digest

from ordermill.llm.arrays import (
    flatten_lists,
    ranges,
    lengths_to_row_indices,
    run_start_mask,
    flatten_texts,
)
from ordermill.llm.corpus import KEY_COLUMNS, KEY_SCHEMA
from ordermill.llm.words import Words, hash_ngrams

HEADS_SCHEMA = f"{KEY_SCHEMA}, head long, number int, total int"
SUFFIXES_SCHEMA = (
    f"{KEY_SCHEMA}, head long, at long, before binary, suffix binary, copied boolean"
)
FIRST_WINDOWS_SCHEMA = (
    f"{KEY_SCHEMA}, start long, count long, copied boolean, digest binary"
)

_POSITION_MASK = np.uint64(0xFFFFFFFF)
_LATER, _ONLY, _FIRST_OF_SEVERAL = range(3)


@dataclass(frozen=True)
class SamplingConfig:
    """Window and head lengths in words. The suffix sampling rate is about 2 / (`offsets` + 1)."""

    min_words: int
    head_words: int

    @property
    def offsets(self) -> int:
        """The number of heads in a window."""
        return self.min_words - self.head_words + 1


class Minimisers:
    """Suffixes sampled at the minimisers of a batch of texts.

    Suffix `i` starts at word `at[i]` and covers `counts[i]` windows starting at word `firsts[i]`.
    The suffixes of text `t` are in the range `bounds[t]:bounds[t + 1]`.
    """

    def __init__(self, texts: pa.Array, sampling: SamplingConfig):
        self.words = words = Words(texts)
        head_hashes = hash_ngrams(words.hashes(), range(sampling.head_words))
        # Pack the position into the low bits, which also breaks ties in favour of the leftmost.
        min_keys = (head_hashes & ~_POSITION_MASK) | np.arange(
            len(words), dtype=np.uint64
        )
        width = 1
        while step := min(width, sampling.offsets - width):
            min_keys[:-step] = np.minimum(min_keys[:-step], min_keys[step:])
            width += step
        window_starts = np.flatnonzero(words.room() >= sampling.min_words)
        min_positions = (min_keys[window_starts] & _POSITION_MASK).view(np.int64)
        run_starts = np.flatnonzero(run_start_mask(min_positions))
        self.at = min_positions[run_starts]
        self.firsts = window_starts[run_starts]
        self.counts = np.diff(run_starts, append=len(min_positions))
        self.heads = head_hashes[self.at].view(np.int64)
        self.bounds = np.searchsorted(self.at, words.bounds)

    def numbered(self, local_indices: pa.Array) -> np.ndarray:
        """Map per-text suffix indices to batch indices. A null list selects all in that text."""
        flat_indices, bounds = flatten_lists(local_indices)
        is_selected = np.repeat(
            local_indices.is_null().to_numpy(zero_copy_only=False), np.diff(self.bounds)
        )
        is_selected[np.repeat(self.bounds[:-1], np.diff(bounds)) + flat_indices] = True
        return np.flatnonzero(is_selected)


def heads_of(docs: pa.RecordBatch, sampling: SamplingConfig) -> pa.RecordBatch:
    """Return each sampled suffix's head hash, index in its text (`number`) and per-text `total`."""
    minimisers = Minimisers(docs["text"], sampling)
    suffix_counts = np.diff(minimisers.bounds)
    return _with_keys(
        docs,
        lengths_to_row_indices(suffix_counts),
        head=minimisers.heads,
        number=ranges(0, suffix_counts).astype(np.int32),
        total=np.repeat(suffix_counts, suffix_counts).astype(np.int32),
    )


def suffixes_of(docs: pa.RecordBatch, sampling: SamplingConfig) -> pa.RecordBatch:
    """Return the suffixes listed in `open` with their context, deduplicated within the batch.

    The first occurrence is kept, with `copied` set if it has duplicates.
    """
    docs = docs.sort_by([(column, "ascending") for column in KEY_COLUMNS])
    minimisers = Minimisers(docs["text"], sampling)
    selected = minimisers.numbered(docs["open"])
    data, word_starts = flatten_texts(minimisers.words.spelled())
    word_bytes = data.tobytes()
    ends = minimisers.firsts + minimisers.counts + sampling.min_words - 1
    byte_offsets = (
        word_starts[positions[selected]].tolist()
        for positions in (minimisers.firsts, minimisers.at, ends)
    )
    groups: dict[tuple[bytes, bytes], list[int]] = {}
    for suffix_index, left, middle, right in zip(selected.tolist(), *byte_offsets):
        groups.setdefault(
            (word_bytes[left:middle], word_bytes[middle:right]), []
        ).append(suffix_index)
    first_indices = np.array([group[0] for group in groups.values()], np.int64)
    doc_indices = minimisers.words.text_of(minimisers.at[first_indices])
    return _with_keys(
        docs,
        doc_indices,
        head=minimisers.heads[first_indices],
        at=minimisers.at[first_indices] - minimisers.words.bounds[doc_indices],
        before=pa.array([before for before, _ in groups], pa.binary()),
        suffix=pa.array([suffix for _, suffix in groups], pa.binary()),
        copied=np.array([len(group) > 1 for group in groups.values()], bool),
    )


def first_windows(suffixes: pa.RecordBatch, sampling: SamplingConfig) -> pa.RecordBatch:
    """Return the runs of first-occurrence windows in a batch of sorted suffixes.

    Suffixes with the batch's first or last head may have duplicates in other batches. Their windows
    are provisional, so they are emitted individually with a `digest` for cross-batch deduplication.
    """
    states, left_lengths = _compute_window_states(suffixes, sampling)
    head_hashes = suffixes["head"].to_numpy()
    is_boundary = (head_hashes == head_hashes[0]) | (head_hashes == head_hashes[-1])
    is_run_start = (np.diff(states, prepend=-1) != 0) | is_boundary[:, None]
    run_starts = np.flatnonzero(is_run_start)
    run_lengths = np.diff(run_starts, append=states.size)
    run_states = states.ravel()[run_starts]
    is_first = run_states != _LATER
    rows, window_offsets = np.divmod(run_starts[is_first], sampling.offsets)

    digests, current_row, words = [None] * len(rows), None, []
    for run in np.flatnonzero(is_boundary[rows]):
        if rows[run] != current_row:
            current_row = rows[run]
            words = b"".join(
                suffixes[column][current_row].as_py() for column in ("before", "suffix")
            ).split(b" ")
        window = words[window_offsets[run] : window_offsets[run] + sampling.min_words]
        digests[run] = xxh3_128_digest(b" ".join(window))
    return _with_keys(
        suffixes,
        rows,
        start=(suffixes["at"].to_numpy() - left_lengths)[rows] + window_offsets,
        count=run_lengths[is_first],
        copied=run_states[is_first] == _FIRST_OF_SEVERAL,
        digest=pa.array(digests, pa.binary()),
    )


def _compute_window_states(
    suffixes: pa.RecordBatch, sampling: SamplingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's window states, from left to right, and its word count in `before`.

    Matches are extended using the longest common prefix (LCP) of adjacent rows: to the right in
    suffix order, and to the left in order of reversed left context. Two windows are equal if every
    LCP between them is long enough in both orders.
    """
    right_ids, right_lengths = _build_word_id_matrix(
        suffixes["suffix"], sampling.min_words, backwards=False
    )
    left_ids, left_lengths = _build_word_id_matrix(
        suffixes["before"], sampling.offsets, backwards=True
    )
    left_order = np.argsort(left_ids.view(f"V{left_ids.strides[0]}").ravel())
    left_ranks = np.argsort(left_order)
    right_lcp = _compute_lcp(right_ids)
    left_lcp = _compute_lcp(left_ids[left_order])

    corpus_order = pc.sort_indices(
        suffixes, [(c, "ascending") for c in (*KEY_COLUMNS, "at")]
    ).to_numpy()
    copied = suffixes["copied"].to_numpy(zero_copy_only=False)
    states = np.full((len(suffixes), sampling.offsets), _LATER, np.int8)
    for n_left in range(sampling.offsets):
        n_right = sampling.min_words - n_left
        rows = corpus_order[
            ((left_lengths >= n_left) & (right_lengths >= n_right))[corpus_order]
        ]
        right_groups = np.cumsum(right_lcp < n_right)[rows]
        left_groups = np.cumsum(left_lcp < n_left)[left_ranks[rows]]
        group_keys = right_groups * (len(suffixes) + 1) + left_groups
        _, first_indices, group_sizes = np.unique(
            group_keys, return_index=True, return_counts=True
        )
        first_rows = rows[first_indices]
        has_duplicates = (group_sizes > 1) | copied[first_rows]
        states[first_rows, left_lengths[first_rows] - n_left] = np.where(
            has_duplicates, _FIRST_OF_SEVERAL, _ONLY
        )
    return states, left_lengths


def _build_word_id_matrix(
    texts: pa.Array, width: int, backwards: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return dictionary-encoded words, one row per text padded with -1, and the word counts."""
    words = Words(texts)
    positions = words.room() - 1 if backwards else ranges(0, words.counts)
    word_ids = np.full((len(texts), width), -1, np.int32)
    word_ids[lengths_to_row_indices(words.counts), positions] = (
        words.spelled().dictionary_encode().indices
    )
    return word_ids, words.counts


def _compute_lcp(word_ids: np.ndarray) -> np.ndarray:
    """Return the length in words of each row's longest common prefix with the previous row."""
    prefix_mask = np.logical_and.accumulate(
        (word_ids[1:] == word_ids[:-1]) & (word_ids[1:] >= 0), axis=1
    )
    return np.concatenate([[0], prefix_mask.sum(axis=1)])


def _with_keys(
    source: pa.RecordBatch, row_indices: np.ndarray, **columns
) -> pa.RecordBatch:
    return pa.record_batch(
        {column: source[column].take(row_indices) for column in KEY_COLUMNS} | columns
    )
