"""Deduplicate long passages across a corpus using a sparse suffix array sorted by Spark."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    arrow_udf,
    bool_or,
    col,
    collect_list,
    count,
    lit,
    sequence,
    size,
    struct,
    when,
)

from ordermill.llm import suffix_array
from ordermill.llm.arrays import (
    to_binary_array,
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    iter_batch_slices,
    ranges,
)
from ordermill.llm.corpus import (
    KEY_COLUMNS,
    pack_with_key,
    select_keyed_texts,
    map_arrow_batches,
    sanitize_utf8,
    stage,
    unpack_rows,
)
from ordermill.llm.suffix_array import Minimisers, SamplingConfig

_SPANS_TYPE = "array<struct<start long, end long>>"
_DEDUP_RESULT_SCHEMA = f"text string, spans {_SPANS_TYPE}, removed long, repeated long"


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, head_words: int = 16
) -> DataFrame:
    """Remove from `text` every window of `min_words` words that occurs earlier in the corpus.

    Occurrences are ordered by document ID, then by position within the document. Words are split
    on ASCII whitespace and compared exactly. Every row is returned with:

    - `removed_spans`: the `start` and exclusive `end` of each removed span, as code point offsets
      into the original text;
    - `removed_words`: the number of words in those spans;
    - `repeated_words`: the number of words in any repeated window, including first occurrences.

    Null, empty and shorter texts are unchanged. `head_words` only affects performance: longer
    heads (suffix prefixes) sample more suffixes but produce fewer false-positive candidates.
    """
    if not 1 <= head_words <= min_words:
        raise ValueError("head_words has to be between 1 and min_words")
    sampling = SamplingConfig(min_words, head_words)
    rows = pack_with_key(docs)
    annotated = stage(
        rows.join(_find_candidate_suffixes(rows, sampling), KEY_COLUMNS, "left"),
        "minimisers",
    )
    has_no_candidates = col("open").isNotNull() & (size("open") == 0)
    candidates = annotated.filter(~has_no_candidates)

    @arrow_udf(_DEDUP_RESULT_SCHEMA)
    def deduplicate(
        texts: pa.Array, suffix_numbers: pa.Array, first_runs: pa.Array
    ) -> pa.Array:
        batches = (
            _remove_duplicate_windows(
                texts[s], suffix_numbers[s], first_runs[s], sampling
            )
            for s in iter_batch_slices(texts)
        )
        return pa.concat_arrays(list(batches))

    joined = candidates.join(
        _find_first_occurrences(candidates, sampling), KEY_COLUMNS, "left"
    )
    deduped_docs = unpack_rows(
        joined.withColumn(
            "cut", deduplicate(sanitize_utf8("_row.text"), "open", "firsts")
        ),
        text=when(col("_row.text").isNotNull(), col("cut.text")),
        removed_spans=col("cut.spans"),
        removed_words=col("cut.removed"),
        repeated_words=col("cut.repeated"),
    )
    unchanged_docs = unpack_rows(
        annotated.filter(has_no_candidates),
        removed_spans=array().cast(_SPANS_TYPE),
        removed_words=lit(0),
        repeated_words=lit(0),
    )
    return deduped_docs.unionByName(unchanged_docs)


def _find_candidate_suffixes(rows: DataFrame, sampling: SamplingConfig) -> DataFrame:
    """Return the suffix numbers to sort per document, omitting documents where all need sorting.

    A suffix with a unique head cannot match its neighbours in sort order. Pruning these by head
    hash alone avoids shuffling the text of most suffixes.
    """
    extract_heads = partial(suffix_array.heads_of, sampling=sampling)
    heads = map_arrow_batches(
        select_keyed_texts(rows), extract_heads, suffix_array.HEADS_SCHEMA
    )
    min_exprs = (
        F.min(column).alias(column) for column in (*KEY_COLUMNS, "number", "total")
    )
    unique_heads = (
        heads.groupBy("head")
        .agg(count("*").alias("count"), *min_exprs)
        .filter("count = 1")
    )
    suffix_numbers = sequence(lit(0), F.max("total") - 1)
    return unique_heads.groupBy(*KEY_COLUMNS).agg(
        array_except(suffix_numbers, collect_list("number")).alias("open")
    )


def _find_first_occurrences(
    candidates: DataFrame, sampling: SamplingConfig
) -> DataFrame:
    """Return each document's runs of candidate windows that are first occurrences in the corpus.

    The suffixes of a very common passage span many range partitions. Each sorted segment emits its
    local first occurrences, and an aggregation selects the earliest overall.
    """
    extract_suffixes = partial(suffix_array.suffixes_of, sampling=sampling)
    sorted_suffixes = (
        map_arrow_batches(
            select_keyed_texts(candidates, "open"),
            extract_suffixes,
            suffix_array.SUFFIXES_SCHEMA,
        )
        .repartitionByRange("head", *KEY_COLUMNS)
        .sortWithinPartitions("head", "suffix", *KEY_COLUMNS, "at")
    )
    find_first_windows = partial(suffix_array.first_windows, sampling=sampling)
    windows = stage(
        map_arrow_batches(
            sorted_suffixes,
            find_first_windows,
            suffix_array.FIRST_WINDOWS_SCHEMA,
            "suffix",
        ),
        "windows",
    )
    earliest = (
        windows.filter(col("digest").isNotNull())
        .groupBy("digest")
        .agg(
            F.min(struct(*KEY_COLUMNS, "start", "count")).alias("first"),
            (bool_or("copied") | (count("*") > 1)).alias("copied"),
        )
        .select("first.*", "copied")
    )
    runs = windows.filter(col("digest").isNull()).drop("digest").unionByName(earliest)
    run = struct("start", "count", "copied")
    return runs.groupBy(*KEY_COLUMNS).agg(collect_list(run).alias("firsts"))


def _remove_duplicate_windows(
    texts: pa.Array,
    suffix_numbers: pa.Array,
    first_runs: pa.Array,
    sampling: SamplingConfig,
) -> pa.Array:
    """Remove the windows of the candidate suffixes, keeping first occurrences."""
    minimisers = Minimisers(texts, sampling)
    words = minimisers.words
    candidates = minimisers.numbered(suffix_numbers)
    runs = first_runs.flatten()
    runs_per_doc = first_runs.value_lengths().fill_null(0).to_numpy()
    run_starts = (
        np.repeat(words.bounds[:-1], runs_per_doc) + runs.field("start").to_numpy()
    )
    run_lengths = runs.field("count").to_numpy()
    is_unique = ~runs.field("copied").to_numpy(zero_copy_only=False)

    start_mask = np.zeros(len(words), bool)
    start_mask[ranges(minimisers.firsts[candidates], minimisers.counts[candidates])] = (
        True
    )
    start_mask[ranges(run_starts[is_unique], run_lengths[is_unique])] = False
    is_repeated = _window_coverage_mask(start_mask, sampling.min_words)
    start_mask[ranges(run_starts, run_lengths)] = False
    is_removed = _window_coverage_mask(start_mask, sampling.min_words)

    span_continues = is_removed & np.roll(is_removed, -1) & (words.room() > 1)
    span_starts = words.starts[is_removed & ~np.roll(span_continues, 1)]
    span_ends = words.ends[is_removed & ~span_continues]
    keep_mask = np.ones(len(words.data), bool)
    keep_mask[words.text_starts[1:] - 1] = False
    keep_mask[ranges(span_starts, span_ends - span_starts)] = False

    span_offsets = np.searchsorted(span_starts, words.text_starts)
    char_offsets = lengths_to_offsets((words.data & 0xC0) != 0x80)
    doc_starts = np.repeat(char_offsets[words.text_starts[:-1]], np.diff(span_offsets))
    spans = to_struct_array(
        start=char_offsets[span_starts] - doc_starts,
        end=char_offsets[span_ends] - doc_starts,
    )
    return to_struct_array(
        text=to_binary_array(
            words.data[keep_mask], lengths_to_offsets(keep_mask)[words.text_starts]
        ).cast(pa.string()),
        spans=to_list_array(spans, span_offsets),
        removed=np.diff(lengths_to_offsets(is_removed)[words.bounds]),
        repeated=np.diff(lengths_to_offsets(is_repeated)[words.bounds]),
    )


def _window_coverage_mask(start_mask: np.ndarray, window_size: int) -> np.ndarray:
    """Return a mask of the words covered by any window whose start is set in `start_mask`."""
    n_started = np.cumsum(start_mask)
    return (
        n_started
        > np.concatenate([np.zeros(window_size, np.int64), n_started])[: len(n_started)]
    )
