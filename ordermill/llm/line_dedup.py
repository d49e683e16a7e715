"""Deduplicate multi-line chunks across a corpus using only built-in Spark functions.

Documents are split with content-defined chunking: boundaries fall at local minima of a rolling hash
over the line hashes. Identical line sequences are therefore chunked the same way at any position,
and inserting or deleting a line only shifts nearby boundaries.
"""

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_join,
    char_length,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    get,
    inline,
    lit,
    rtrim,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from ordermill.llm.corpus import (
    KEY_COLUMNS,
    pack_with_key,
    evaluate_once,
    null_to_empty,
    stage,
    unpack_rows,
)

# Keep empty lines attached to the preceding line.
_LINE_BREAK = r"\n(?=[^\r\n])"


def remove_repeated_chunks(
    docs: DataFrame, min_lines: int = 2, rolling_lines: int = 2, min_chars: int = 20
) -> DataFrame:
    """Remove chunks from each `text` that are byte-identical to an earlier chunk in the corpus.

    Chunks are ordered by document ID, then by position within the document. A chunk has at least
    `min_lines` lines, and about twice as many on average. Chunks under `min_chars` characters are
    kept, as are texts with too few lines, including null and empty texts. Every row is returned
    with `n_chunks`, `removed_chunks` and `removed_lines`; `text` is empty if all chunks are removed.

    Only hashes are shuffled to find candidate duplicates. Both that step and the byte comparison
    are aggregations, so a chunk shared by most documents is partially aggregated in each task.
    """
    if min_lines < 2 or not 1 <= rolling_lines <= 64:
        raise ValueError(
            "chunks need at least 2 lines, and the hash rolls over 1 to 64"
        )
    lines = split(null_to_empty("_row.text"), _LINE_BREAK)
    chunked = pack_with_key(docs).withColumn(
        "edges", _chunk_boundaries(lines, min_lines, rolling_lines)
    )
    chunk_numbers = sequence(lit(0), size("edges") - 2)
    is_small = (col("n_lines") < min_lines) | (char_length("chunk") < min_chars)

    # Chunks with a unique hash are kept; the rest are listed in `open` as candidate duplicates.
    # Small chunks are always kept, so include the chunk key in their hash to make it unique.
    chunk_hashes = _explode_chunks(chunked, lines, chunk_numbers).select(
        *KEY_COLUMNS,
        "number",
        xxhash64("chunk", when(is_small, _chunk_key())).alias("hash")
    )
    unique_chunks = (
        chunk_hashes.groupBy("hash")
        .agg(
            count("*").alias("count"),
            *(F.min(c).alias(c) for c in (*KEY_COLUMNS, "number"))
        )
        .filter(col("count") == 1)
    )
    annotated = chunked.join(_collect_chunk_numbers(unique_chunks), KEY_COLUMNS, "left")
    annotated = stage(
        annotated.withColumn("open", _exclude_listed_chunks(chunk_numbers)).drop(
            "listed"
        ),
        "chunks",
    )

    candidates = annotated.filter(size("open") > 0)
    first_occurrences = (
        _explode_chunks(candidates, lines, col("open"))
        .groupBy(
            xxhash64("chunk"), col("chunk").cast("binary"), when(is_small, _chunk_key())
        )
        .agg(F.min(_chunk_key()).alias("place"))
        .select("place.*")
    )
    joined = candidates.join(
        _collect_chunk_numbers(first_occurrences), KEY_COLUMNS, "left"
    )
    verified = joined.withColumn("open", _exclude_listed_chunks(col("open"))).drop(
        "listed"
    )
    rows = annotated.filter(size("open") == 0).unionByName(verified)

    duplicates = col("open")
    retained_chunks = evaluate_once(
        lines,
        lambda doc_lines: transform(
            array_except(chunk_numbers, duplicates), _make_chunk_slicer(doc_lines)
        ),
    )
    deduped_text = array_join(flatten(retained_chunks), "\n")
    return unpack_rows(
        rows,
        text=when(size(duplicates) > 0, deduped_text).otherwise(col("_row.text")),
        n_chunks=size("edges") - 1,
        removed_chunks=size(duplicates),
        removed_lines=aggregate(
            duplicates, lit(0), lambda acc, n: acc + _chunk_line_count(n)
        ),
    )


def _chunk_boundaries(lines: Column, min_lines: int, rolling_lines: int) -> Column:
    """Return the starting line index of each chunk, followed by the total line count."""

    def compute_rolling_hashes(hashes: Column) -> Column:
        def hash_window(_: Column, index: Column) -> Column:
            window = (
                coalesce(get(hashes, index - n), lit(0)) for n in range(rolling_lines)
            )
            return reduce(
                lambda acc, value: _rotate_left(acc).bitwiseXOR(value), window
            )

        return transform(hashes, hash_window)

    def find_boundaries(hashes: Column) -> Column:
        n_lines = size(hashes)

        def is_boundary(index: Column) -> Column:
            current = get(hashes, index - 1)
            local_min_checks = (
                (current < get(hashes, index - 1 - n))
                & (current <= get(hashes, index - 1 + n))
                for n in range(1, min_lines)
            )
            in_range = index.between(min_lines, n_lines - min_lines)
            return (
                (index == 0)
                | (index == n_lines)
                | reduce(and_, local_min_checks, in_range)
            )

        return F.filter(sequence(lit(0), n_lines), is_boundary)

    line_hashes = transform(
        lines, lambda line: xxhash64(_strip_trailing_newlines(line))
    )
    return evaluate_once(
        evaluate_once(line_hashes, compute_rolling_hashes), find_boundaries
    )


def _explode_chunks(rows: DataFrame, lines: Column, chunk_numbers: Column) -> DataFrame:
    """Return one row per selected chunk, with its `number`, `n_lines` and text (`chunk`)."""

    def build_chunks(doc_lines: Column) -> Column:
        def build_chunk(number: Column) -> Column:
            text = _strip_trailing_newlines(
                array_join(_make_chunk_slicer(doc_lines)(number), "\n")
            )
            return struct(
                number.alias("number"),
                _chunk_line_count(number).alias("n_lines"),
                text.alias("chunk"),
            )

        return transform(chunk_numbers, build_chunk)

    return rows.select(*KEY_COLUMNS, inline(evaluate_once(lines, build_chunks)))


def _make_chunk_slicer(lines: Column) -> Callable[[Column], Column]:
    return lambda number: F.slice(
        lines, get("edges", number) + 1, _chunk_line_count(number)
    )


def _chunk_line_count(number: Column) -> Column:
    return get("edges", number + 1) - get("edges", number)


def _chunk_key() -> Column:
    return struct(*KEY_COLUMNS, "number")


def _collect_chunk_numbers(chunks: DataFrame) -> DataFrame:
    return chunks.groupBy(*KEY_COLUMNS).agg(collect_list("number").alias("listed"))


def _exclude_listed_chunks(chunk_numbers: Column) -> Column:
    return array_except(chunk_numbers, coalesce("listed", array()))


def _strip_trailing_newlines(text: Column) -> Column:
    return rtrim(text, lit("\r\n"))


def _rotate_left(value: Column) -> Column:
    return shiftleft(value, 1).bitwiseOR(shiftrightunsigned(value, 63))
