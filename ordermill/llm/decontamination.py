"""Detect benchmark passages in training documents, allowing for word substitutions.

A spaced seed is the hash of the words selected by a fixed mask, so it is unaffected by changes at
the positions the mask ignores. Documents and benchmark items are joined on their seeds, and each
match yields a candidate alignment that is then verified word by word.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    array_min,
    bit_or,
    call_function,
    coalesce,
    col,
    concat,
    count_distinct,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    nullif,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    struct,
    transform,
    when,
)

from ordermill.llm.arrays import to_list_array, to_struct_array
from ordermill.llm.corpus import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    MAX_ID,
    pack_with_key,
    select_keyed_texts,
    evaluate_once,
    map_arrow_batches,
    stage,
    unpack_rows,
)
from ordermill.llm.words import Words, hash_ngrams
from ordermill.operators.joins import skew_aware_join

# The Bloom filter has at most 2^22 slots of 64 bits, and a seed sets six bits of one slot.
MAX_SLOT_BITS = 22
_BIT_FIELDS = range(0, 36, 6)

_SEEDED = f"{KEY_SCHEMA}, words array<long>, seeds array<struct<seed long, at long>>"


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as `words` aligned words with at most `substitutions` mismatches.

    In a mask, 1 selects a word and 0 ignores it. The masks must guarantee a seed match for every
    overlap. Items shorter than `words` must match over their full length, with only as many
    substitutions as the masks are guaranteed to tolerate. Items shorter than every mask are too
    short to indicate contamination and never match.
    """

    words: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111011", "111001011")

    def __post_init__(self):
        if self.tolerance(self.words) < self.substitutions:
            raise ValueError("these masks would miss some overlaps")

    def offsets(self) -> list[list[int]]:
        """Return the word offsets selected by each mask."""
        return [
            [i for i, flag in enumerate(mask) if flag == "1"] for mask in self.masks
        ]

    def tolerance(self, length: int) -> int:
        """Return the most substitutions that always leave a seed intact in `length` words.

        The result is capped at `substitutions`, and is -1 if no mask fits.
        """
        seeds = [
            {start + offset for offset in offsets}
            for offsets in self.offsets()
            for start in range(length - offsets[-1])
        ]
        for count in range(self.substitutions + 1):
            for mismatches in combinations(range(length), count):
                if not any(seed.isdisjoint(mismatches) for seed in seeds):
                    return count - 1
        return self.substitutions


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return one row per alignment where a document overlaps a benchmark item (`item_id`, `text`).

    Each row has `doc_id`, `item_id`, the document's `start_word` and exclusive `end_word`, and the
    number of `matched_words` in that span. Words are case-insensitive alphanumeric runs, compared
    by 64-bit hash. Null and empty texts never match, and duplicate rows are counted once.
    """
    return _compute_overlaps(pack_with_key(docs), benchmark, rule).select(
        nullif("_id", lit(MAX_ID)).alias("doc_id"),
        nullif("item_id", lit(MAX_ID)).alias("item_id"),
        "start_word",
        "end_word",
        "matched_words",
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Add a `contaminated` flag to every row, using the same criteria as `find_overlaps`.

    `n_items` is the number of overlapping items, and `matched_words` is the match count of the best
    overlap. Both are 0 for clean documents, and so for all documents if the benchmark is empty.
    """
    rows = pack_with_key(docs)
    overlap_stats = (
        _compute_overlaps(rows, benchmark, rule)
        .groupBy(*KEY_COLUMNS)
        .agg(
            count_distinct("item").alias("n_items"),
            F.max("matched_words").alias("matched"),
        )
    )
    return unpack_rows(
        rows.join(stage(overlap_stats, "contaminated"), KEY_COLUMNS, "left"),
        contaminated=col("n_items").isNotNull(),
        n_items=coalesce("n_items", lit(0)),
        matched_words=coalesce("matched", lit(0)),
    )


def _compute_overlaps(
    rows: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> DataFrame:
    item_texts = select_keyed_texts(
        pack_with_key(benchmark.select(col("item_id").alias("doc_id"), "text"))
    )
    items = _extract_seeds(
        item_texts.distinct(), rule, lambda seeds: np.arange(len(seeds))
    )
    items = stage(items.withColumn("item", monotonically_increasing_id()), "items")
    item_seeds = items.select("item", inline("seeds")).withColumnRenamed(
        "at", "item_at"
    )

    # The Bloom filter prunes nearly all corpus seeds, and so most documents, before the join.
    bloom = rows.sparkSession.sparkContext.broadcast(_build_bloom_filter(item_seeds))
    candidates = _extract_seeds(
        select_keyed_texts(rows),
        rule,
        lambda seeds: _probe_bloom_filter(bloom.value, seeds),
    )
    candidates = stage(candidates.dropDuplicates(KEY_COLUMNS), "suspects")
    alignments = (
        skew_aware_join(
            candidates.select(*KEY_COLUMNS, inline("seeds")), item_seeds, "seed"
        )
        .select(
            *KEY_COLUMNS,
            "item",
            (col("at") - col("item_at")).cast("int").alias("shift"),
        )
        .distinct()
    )
    item_words = items.select(
        "item", col("_id").alias("item_id"), col("words").alias("wanted")
    )
    aligned = skew_aware_join(stage(alignments, "alignments"), item_words, "item").join(
        candidates, KEY_COLUMNS
    )
    return aligned.select(
        *KEY_COLUMNS, "item", "item_id", inline(_verify_overlap(rule))
    )


def _extract_seeds(
    texts: DataFrame,
    rule: OverlapRule,
    select_seeds: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Return each text's word hashes and selected seeds, dropping texts with no selected seeds."""
    mask_offsets = rule.offsets()

    def extract_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = Words.plain(batch["text"])
        hashes = words.hashes()
        words_remaining = words.room()
        seeds, positions = [], []
        for offsets in mask_offsets:
            ngram_hashes = hash_ngrams(hashes, offsets)
            selected = select_seeds(ngram_hashes)
            positions.append(selected[words_remaining[selected] > offsets[-1]])
            seeds.append(ngram_hashes[positions[-1]])
        order = np.argsort(np.concatenate(positions), kind="stable")
        seeds = np.concatenate(seeds)[order]
        positions = np.concatenate(positions)[order]
        bounds = np.searchsorted(positions, words.bounds)
        positions_in_text = positions - words.bounds[words.text_of(positions)]
        return (
            batch.select(KEY_COLUMNS)
            .append_column("words", to_list_array(hashes.view(np.int64), words.bounds))
            .append_column(
                "seeds",
                to_list_array(
                    to_struct_array(seed=seeds.view(np.int64), at=positions_in_text),
                    bounds,
                ),
            )
            .filter(np.diff(bounds) > 0)
        )

    return map_arrow_batches(texts, extract_batch, _SEEDED)


def _build_bloom_filter(item_seeds: DataFrame) -> np.ndarray:
    """Build a size-capped Bloom filter. Saturation adds false positives, never false negatives."""
    slot_bits = min(MAX_SLOT_BITS, item_seeds.count().bit_length() + 4)
    bit_indices = (
        shiftright("seed", shift).bitwiseAND(63).cast("int") for shift in _BIT_FIELDS
    )
    bit_masks = (
        call_function("shiftleft", lit(1).cast("long"), index) for index in bit_indices
    )
    slots = (
        item_seeds.groupBy(shiftrightunsigned("seed", 64 - slot_bits).alias("slot"))
        .agg(bit_or(reduce(lambda a, b: a.bitwiseOR(b), bit_masks)).alias("bits"))
        .toArrow()
    )
    bloom = np.zeros(1 << slot_bits, np.int64)
    bloom[slots["slot"].to_numpy()] = slots["bits"].to_numpy()
    return bloom.view(np.uint64)


def _probe_bloom_filter(bloom: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Return the indices of the seeds that the Bloom filter might contain."""
    slots = bloom[(seeds >> (65 - len(bloom).bit_length())).view(np.int64)]
    hits = np.flatnonzero(slots)
    for shift in _BIT_FIELDS:
        hits = hits[(slots[hits] >> ((seeds[hits] >> shift) & 63)) & 1 == 1]
    return hits


def _verify_overlap(rule: OverlapRule) -> Column:
    """Compare item words (`wanted`) to `words` at offset `shift`, returning at most one overlap."""
    shift = col("shift")
    item_size = size("wanted")
    start = greatest(shift, lit(0))
    end = least(shift + item_size, size("words"))
    min_length = least(item_size, lit(rule.words))
    step = get(lit([rule.tolerance(n) + 1 for n in range(rule.words + 1)]), min_length)

    def is_match(position: Column) -> Column:
        return get("words", position) == get("wanted", position - shift)

    def find_matched_positions(boundaries: Column) -> Column:
        """Return the matching word positions in spans of at least `min_length` words.

        Each span lies between boundaries `step` apart, so it stays within the substitution limit.
        """

        def build_span(left: Column, index: Column) -> Column:
            right = coalesce(get(boundaries, index + step), end)
            return when(right - left > min_length, sequence(left + 1, right - 1))

        spans = array_compact(transform(boundaries, build_span))
        return F.filter(array_distinct(flatten(spans)), is_match)

    def build_overlap(positions: Column) -> Column:
        overlap = struct(
            array_min(positions).alias("start_word"),
            (array_max(positions) + 1).alias("end_word"),
            size(positions).alias("matched_words"),
        )
        return when(size(positions) > 0, array(overlap))

    mismatches = F.filter(
        sequence(start, end - 1), lambda position: ~is_match(position)
    )
    return evaluate_once(
        evaluate_once(concat(array(start - 1), mismatches), find_matched_positions),
        build_overlap,
    )
