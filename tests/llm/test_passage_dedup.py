"""Tests that sparse suffix array deduplication matches a brute-force sliding-window reference."""

from collections import Counter
from itertools import groupby
from random import Random

import pytest

from ordermill.llm.passage_dedup import remove_repeated_passages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    tokenize_on_whitespace,
    collect_by_doc_id,
    generate_text,
    table,
    words,
)
from tests.support import to_multiset


def brute_force_passage_dedup(texts, window_size):
    matches_by_doc = [tokenize_on_whitespace(text) for text in texts]
    windows_by_doc = [
        [
            tuple(match[0] for match in doc[n : n + window_size])
            for n in range(len(doc) - window_size + 1)
        ]
        for doc in matches_by_doc
    ]
    counts = Counter(window for doc in windows_by_doc for window in doc)
    seen = set()
    for text, matches, doc in zip(texts, matches_by_doc, windows_by_doc):
        removed, repeated, spans = set(), set(), []
        for start, window in enumerate(doc):
            removed.update(range(start, start + window_size) if window in seen else ())
            repeated.update(
                range(start, start + window_size) if counts[window] > 1 else ()
            )
            seen.add(window)
        for is_removed, run in groupby(range(len(matches)), removed.__contains__):
            run = list(run)
            spans += [(matches[run[0]].start(), matches[run[-1]].end())] * is_removed
        for start, end in reversed(spans):
            text = text[:start] + text[end:]
        yield text, spans, len(removed), len(repeated)


@pytest.mark.parametrize(
    ("length", "head", "vocabulary", "batch"),
    [(50, 16, 5000, 10_000), (8, 2, 3, 37), (6, 6, 4, 500)],
)
def test_removed_passages_match_brute_force(spark, length, head, vocabulary, batch):
    session, rng = spark.newSession(), Random(length)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    passages = [
        words(rng, n, vocabulary) for n in (length - 1, length, length + 1, 3 * length)
    ]
    texts = list(EDGE_CASE_TEXTS)
    for _ in range(70):
        tokens = []
        for passage in rng.choices(passages, k=2):
            tokens += ["é", *words(rng, rng.randrange(9), vocabulary)]
            tokens += passage[rng.choice([0, 0, length // 2, length]) :]
        texts.append(
            "".join(token + rng.choice([" ", " ", "\n", "  "]) for token in tokens)
        )

    rows = collect_by_doc_id(
        remove_repeated_passages(table(session, texts), length, head)
    )
    for doc_id, expected in enumerate(brute_force_passage_dedup(texts, length)):
        row = rows[doc_id]
        spans = list(map(tuple, row.removed_spans))
        assert (row.text, spans, row.removed_words, row.repeated_words) == expected


def test_lowest_doc_id_keeps_passage_regardless_of_offset(spark):
    rng = Random(1)
    passage = generate_text(rng, 50)
    docs = [
        (None, passage),
        (5, f"a {passage} b"),
        (5, f"a {passage} b"),
        (5, "another text"),
    ]
    docs += [(-3, f"{generate_text(rng, 400_000)} {passage}")] * 2
    deduped_df = remove_repeated_passages(table(spark, docs)).select(
        "doc_id", "text", "removed_words"
    )
    expected = [
        (None, "", 50),
        (5, "a  b", 50),
        (5, "a  b", 50),
        (5, "another text", 0),
    ]
    assert to_multiset(deduped_df) == to_multiset(expected + [(*docs[-1], 0)] * 2)
