"""Tests for exact and line-chunk deduplication, neither of which runs Python on the executors."""

from collections import defaultdict
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from xxhash import xxh64_intdigest

from ordermill.llm import corpus, exact_dedup, line_dedup
from ordermill.llm.exact_dedup import mark_exact_copies
from ordermill.llm.line_dedup import remove_repeated_chunks
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_by_doc_id,
    generate_text,
    table,
)
from tests.support import to_multiset, largest_task_share, physical_plan


@pytest.mark.parametrize(
    "sieve_rows", [1 << 21, 1], ids=["roomy sieve", "overfull sieve"]
)
def test_exact_duplicate_groups_match_brute_force(cluster, monkeypatch, sieve_rows):
    monkeypatch.setattr(exact_dedup, "SIEVE_ROWS", sieve_rows)
    rng, long_text = Random(1), "long " * 100_000
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text + "a",
        long_text + "A",
        long_text + "b",
        "É",
        "é",
        "a b",
        "a  b",
    ]
    texts += ["".join(rng.choices("aAbc", k=rng.randrange(6))) for _ in range(300)]
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[ascii_lower(text)].append(doc_id)
    expected = [
        (n, max(ids), len(ids), n == max(ids)) for ids in groups.values() for n in ids
    ]
    assert to_multiset(
        mark_exact_copies(table(cluster, texts), 2).drop("text")
    ) == to_multiset(expected)


def test_exact_dedup_handles_null_and_duplicate_ids(spark):
    docs = [(1, "a"), (1, "a"), (None, "A"), (1, "bb"), (None, "ccc")]
    duplicate_rows = [(1, 1, 3, True), (1, 1, 3, True), (None, 1, 3, False)]
    unique_rows = [(1, 1, 1, True), (None, None, 1, True)]
    assert to_multiset(
        mark_exact_copies(table(spark, docs)).drop("text")
    ) == to_multiset(duplicate_rows + unique_rows)


def test_large_duplicate_group_does_not_cause_skew(spread):
    text_col = when(col("id") % 2 == 0, "copy").otherwise(
        (col("id") % 1999).cast("string")
    )
    docs_df = (
        spread.range(0, 8000, numPartitions=16)
        .select("id", text_col)
        .toDF("doc_id", "text")
    )
    assert largest_task_share(mark_exact_copies(docs_df)) < 0.3


def split_into_chunks(lines: list[str], min_lines: int) -> list[list[str]]:
    hashes = [0, *(xxh64_intdigest(line.encode(), 42) for line in lines)]
    rolling_hashes = [
        ((b << 1 | b >> 63) % 2**64 ^ a) ^ 2**63 for a, b in pairwise(hashes)
    ]
    boundaries = [
        pos
        for pos in range(min_lines, len(lines) - min_lines + 1)
        if min(
            range(pos - min_lines, pos + min_lines - 1), key=rolling_hashes.__getitem__
        )
        == pos - 1
    ]
    return [lines[start:end] for start, end in pairwise([0, *boundaries, len(lines)])]


@pytest.mark.parametrize("least", [2, 3])
def test_removed_chunks_match_brute_force(cluster, least):
    rng = Random(least)
    line_pool = [generate_text(rng, rng.randrange(1, 5)) for _ in range(40)]
    texts, expected, seen = [], [], set()
    for doc_id in range(100):
        start = rng.randrange(40)
        lines = (
            rng.choices(line_pool, k=2) + line_pool[start : start + rng.randrange(25)]
        )
        chunks, retained_chunks = split_into_chunks(lines, least), []
        for chunk in chunks:
            chunk_text = "\n".join(chunk)
            retained_chunks += [chunk] * (
                chunk_text not in seen or len(chunk_text) < 20 or len(chunk) < least
            )
            seen.add(chunk_text)
        retained_lines = [line for chunk in retained_chunks for line in chunk]
        texts.append("\n".join(lines))
        counts = (
            len(chunks),
            len(chunks) - len(retained_chunks),
            len(lines) - len(retained_lines),
        )
        expected.append((doc_id, "\n".join(retained_lines), *counts))
    assert sum(row[-1] for row in expected) > 300
    assert to_multiset(
        remove_repeated_chunks(table(cluster, texts), least)
    ) == to_multiset(expected)


def test_chunk_dedup_removes_shifted_blocks_and_keeps_single_lines(spark):
    rng = Random(1)
    block = [generate_text(rng, 6) for _ in range(40)]
    texts = [
        "\n\n".join([*(generate_text(rng, 6) for _ in range(n)), *block])
        for n in range(6)
    ]
    texts += [block[0], block[0], None, ""]
    rows = collect_by_doc_id(remove_repeated_chunks(table(spark, texts)))
    assert all(rows[n].removed_lines >= 34 for n in range(1, 6))
    assert all(rows[n].text == texts[n] for n in (0, 6, 7, 8, 9))


def test_chunk_dedup_handles_null_ids_duplicate_ids_and_long_text(spark):
    text = "the first line\nthe second line"
    long_text = "\n".join(map(str, range(10**9, 10**9 + 30_000)))
    docs = [
        (None, text),
        (2, text),
        (2, text),
        (2, long_text),
        (3, text),
        (3, long_text),
    ]
    deduped_df = remove_repeated_chunks(table(spark, docs)).select("doc_id", "text")
    assert to_multiset(deduped_df) == to_multiset(
        [(None, ""), (2, text), (2, text), (2, long_text), (3, ""), (3, "")]
    )


def test_hash_collisions_do_not_remove_distinct_chunks(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda *columns: lit(7).cast("long"))
    texts = ["the first line\nthe second line", "the first line\nthe Second line"]
    deduped_df = remove_repeated_chunks(table(spark, [*texts, texts[1]])).select(
        "doc_id", "text"
    )
    assert to_multiset(deduped_df) == to_multiset(enumerate([*texts, ""]))


@pytest.mark.parametrize(
    ("module", "operator"),
    [(exact_dedup, mark_exact_copies), (line_dedup, remove_repeated_chunks)],
)
def test_physical_plans_have_no_python_operators(
    spark, small_source, monkeypatch, module, operator
):
    plans = []

    def spy_stage(df, purpose):
        plans.append(physical_plan(df))
        return corpus.stage(df, purpose)

    monkeypatch.setattr(module, "stage", spy_stage)
    plans.append(
        physical_plan(operator(corpus.read_table(spark, small_source, "documents")))
    )
    assert not [
        plan
        for plan in plans
        for keyword in ("Python", "Arrow", "RDD")
        if keyword in plan
    ]
