"""Spaced-seed matching finds exactly the same overlaps as brute-force alignment."""

import re
from random import Random

import pytest

from ordermill.llm import decontamination
from ordermill.llm.decontamination import OverlapRule, find_overlaps, flag_contamination
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, table, words
from tests.support import to_multiset


def benchmark(spark, items):
    return table(spark, items, 1).toDF("item_id", "text")


def brute_force_alignments(texts, items, rule=OverlapRule()):
    texts, items = (
        [re.findall(r"[^\W_]+", t.lower()) for t in corpus] for corpus in (texts, items)
    )
    for item_id, item in enumerate(items):
        length = min(rule.words, len(item))
        max_mismatches = rule.tolerance(length)
        for doc_id, text in enumerate(texts):
            for offset in range(-len(item), len(text)):
                matched = set()
                for start in range(
                    max(offset, 0), min(len(text), offset + len(item)) - length + 1
                ):
                    window_matches = {
                        n
                        for n in range(start, start + length)
                        if text[n] == item[n - offset]
                    }
                    matched |= (
                        window_matches
                        if length - len(window_matches) <= max_mismatches
                        else set()
                    )
                if matched:
                    yield doc_id, item_id, min(matched), max(matched) + 1, len(matched)


@pytest.mark.parametrize("slot_bits", [22, 2], ids=["roomy filter", "overfull filter"])
def test_overlaps_match_brute_force(cluster, monkeypatch, slot_bits):
    monkeypatch.setattr(decontamination, "MAX_SLOT_BITS", slot_bits)
    rng = Random(slot_bits)
    items = [words(rng, n, 30) for n in (3, 7, 8, 10, 12, 13, 14, 25, 40)] + [
        ["ha"] * 15
    ]
    texts = ["ha " * 20]
    for _ in range(120):
        item = rng.choice(items)
        excerpt = item[rng.choice([0, 0, 3]) : rng.choice([None, None, -2])]
        mutated = [word if rng.random() > 0.15 else "other" for word in excerpt]
        prefix, suffix = (words(rng, rng.choice([0, 1, 9]), 30) for _ in range(2))
        texts.append(" ".join(prefix + mutated + suffix))
    items = [" ".join(item) for item in items]
    expected = to_multiset(brute_force_alignments(texts, items))
    assert 30 < len({row[0] for row in expected}) < 100
    assert (
        to_multiset(find_overlaps(table(cluster, texts), benchmark(cluster, items)))
        == expected
    )


def test_ignores_case_and_punctuation_and_flags_duplicate_or_null_ids_per_row(spark):
    rng = Random(1)
    item = "Élan " + generate_text(rng, 19)
    reformatted = "“" + item.upper().replace(" ", ",\n— ") + "”"
    long_text = f"{generate_text(rng, 400_000)} {item}"
    docs = [
        (1, reformatted),
        (1, reformatted),
        (1, "clean"),
        (None, long_text),
        (None, None),
    ]
    items = [(7, item), (7, item), (None, item), *enumerate(EDGE_CASE_TEXTS[:5])]
    flagged = flag_contamination(table(spark, docs), benchmark(spark, items)).drop(
        "text"
    )
    hit, clean = (True, 2, 20), (False, 0, 0)
    assert to_multiset(flagged) == to_multiset(
        [(1, *hit), (1, *hit), (1, *clean), (None, *hit), (None, *clean)]
    )


def test_empty_benchmark_flags_no_documents(spark):
    flagged = flag_contamination(table(spark, EDGE_CASE_TEXTS), benchmark(spark, []))
    assert [row.contaminated for row in flagged.collect()] == [False] * len(
        EDGE_CASE_TEXTS
    )


def test_rejects_masks_that_could_miss_an_overlap():
    assert [OverlapRule().tolerance(length) for length in (6, 7, 10, 13)] == [
        -1,
        0,
        1,
        2,
    ]
    with pytest.raises(ValueError, match="would miss"):
        OverlapRule(masks=("111111",))
