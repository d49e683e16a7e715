"""Jaccard similarity join of two bounded blocks of sets, using a prefix tree on the build side."""

from collections.abc import Iterator
from dataclasses import dataclass, field
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from ordermill.llm.arrays import lengths_to_offsets, ranges, lengths_to_row_indices


class SetBlock(NamedTuple):
    """A block of sets, each stored as a sorted array of element ranks.

    `sizes` holds the full cardinalities, since `sets` may omit elements unique to one set.
    """

    sets: list[np.ndarray]
    sizes: np.ndarray


@dataclass
class _Node:
    """Radix tree node for sets with a common prefix. `run` is the edge label from its parent."""

    run: np.ndarray
    smallest: int
    deepest: int
    children: dict[int, "_Node"] = field(default_factory=dict)
    ending: list[int] = field(default_factory=list)

    def split(self, length: int) -> None:
        child = _Node(
            self.run[length:], self.smallest, self.deepest, self.children, self.ending
        )
        self.run, self.children, self.ending = (
            self.run[:length],
            {child.run[0]: child},
            [],
        )


def find_similar_sets(
    build_block: SetBlock, probe_block: SetBlock, threshold: Fraction
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (build set index, probe indices) for Jaccard similarities of at least `threshold`.

    All probes traverse the tree together, so overlap with a common prefix is computed once per
    subtree. A probe is pruned from a subtree as soon as the remaining elements, in either the probe
    or the subtree's longest set, cannot reach the overlap required by the subtree's smallest set.
    """

    def min_overlap(size: int, probe_ids: np.ndarray) -> np.ndarray:
        total = threshold.numerator * (size + probe_block.sizes[probe_ids])
        return -(-total // (threshold.numerator + threshold.denominator))

    index = _ProbeIndex(
        probe_block, 1 + max(ranks[-1] for ranks in build_block.sets + probe_block.sets)
    )
    all_probes = np.arange(len(probe_block.sets))
    stack = [
        (node, 0, all_probes, np.zeros_like(all_probes))
        for node in _build_radix_tree(build_block).values()
    ]
    while stack:
        node, depth, probe_ids, overlaps = stack.pop()
        remaining = np.minimum(
            index.count_from(node.run[0], probe_ids), node.deepest - depth
        )
        is_candidate = overlaps + remaining >= min_overlap(node.smallest, probe_ids)
        if not is_candidate.any():
            continue
        probe_ids = probe_ids[is_candidate]
        overlaps = overlaps[is_candidate] + index.overlaps(node.run)[probe_ids]
        for set_idx in node.ending:
            yield set_idx, probe_ids[
                overlaps >= min_overlap(build_block.sizes[set_idx], probe_ids)
            ]
        depth += len(node.run)
        stack.extend(
            (child, depth, probe_ids, overlaps) for child in node.children.values()
        )


def _build_radix_tree(block: SetBlock) -> dict[int, _Node]:
    """Build a path-compressed prefix tree and return its top-level nodes."""
    roots: dict[int, _Node] = {}
    for set_idx, (ranks, size) in enumerate(zip(*block)):
        children, suffix = roots, ranks
        while len(suffix):
            node = children.setdefault(suffix[0], _Node(suffix, size, len(ranks)))
            prefix_length = _common_prefix_length(node.run, suffix)
            if prefix_length < len(node.run):
                node.split(prefix_length)
            node.smallest, node.deepest = min(node.smallest, size), max(
                node.deepest, len(ranks)
            )
            children = node.children
            suffix = suffix[prefix_length:]
        node.ending.append(set_idx)
    return roots


def _common_prefix_length(a: np.ndarray, b: np.ndarray) -> int:
    mismatches = np.flatnonzero(a[: len(b)] != b[: len(a)])
    return mismatches[0] if len(mismatches) else min(len(a), len(b))


class _ProbeIndex:
    """Forward and inverted index for vectorized element lookups across all probe sets."""

    def __init__(self, probe_block: SetBlock, rank_count: int):
        lengths = np.array([len(ranks) for ranks in probe_block.sets])
        ranks = np.concatenate(probe_block.sets)
        probe_ids = lengths_to_row_indices(lengths)
        self.rank_count = rank_count
        self.ends = np.cumsum(lengths)
        self.by_probe = probe_ids * rank_count + ranks
        self.holders = probe_ids[np.argsort(ranks)]
        self.holder_counts = np.bincount(ranks, minlength=rank_count)
        self.holder_starts = lengths_to_offsets(self.holder_counts)

    def count_from(self, min_rank: int, probe_ids: np.ndarray) -> np.ndarray:
        """Count the elements with rank at least `min_rank` in each of the given probes."""
        return self.ends[probe_ids] - np.searchsorted(
            self.by_probe, probe_ids * self.rank_count + min_rank
        )

    def overlaps(self, ranks: np.ndarray) -> np.ndarray:
        """Return the size of each probe's intersection with `ranks`."""
        postings = self.holders[
            ranges(self.holder_starts[ranks], self.holder_counts[ranks])
        ]
        return np.bincount(postings, minlength=len(self.ends))
