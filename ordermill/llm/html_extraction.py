"""Extract the main text of web pages with two-pass block rules (based on Pomikálek, 2011).

The first pass classifies each block independently by length, link density and stop-word density.
The second classifies the undecided blocks from the labels of their nearest GOOD or BAD neighbours.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from enum import Enum, auto
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import char_length

from ordermill.llm.corpus import apply_text_udf
from ordermill.llm.html_blocks import (
    HEADINGS,
    Block,
    BoilerplateElement,
    ContentZone,
    split_blocks,
)

# The most common function words in English, French, German, Spanish and Russian, one line each.
STOP_WORDS = frozenset("""
    a an and are as at be but by for from has have in is it not of on or that the this to was with
    au avec ce dans de des du elle en est et il la le les ne par pas pour que qui sur un une
    als auch auf das dem den der des die ein eine für im in ist mit nicht sich und von zu
    al como con de del el en es la las lo los no para por que se su un una y
    а в для и из к как на не но о он от по с у что это
    """.split())


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for first-pass classification. Lengths are in characters."""

    short_below: int = 70
    long_from: int = 200
    max_link_density: float = 0.33
    max_article_link_density: float = 0.8
    some_stop_words: float = 0.08
    many_stop_words: float = 0.16
    stop_words: frozenset[str] = STOP_WORDS


class BlockLabel(Enum):
    """First-pass label of a block. LIKELY and SHORT are resolved in the second pass."""

    GOOD = auto()
    BAD = auto()
    LIKELY = auto()
    SHORT = auto()


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Add the main `text` extracted from each page's full `html`, and its length as `n_chars`.

    Blocks keep their order and are separated by a blank line. Null, empty and textless pages yield
    an empty string. Rows are processed independently, with best-effort parsing of malformed HTML.
    """

    def extract_batch(html: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(page, rules) for page in html.to_pylist()], pa.string()
        )

    with_text = pages.withColumn(
        "text", apply_text_udf("html", extract_batch, "string")
    )
    return with_text.withColumn("n_chars", char_length("text").cast("long"))


def extract_page_text(page: str, rules: BlockRules = BlockRules()) -> str:
    """Extract the main text of a single page.

    Semantic markup is used where available. Blocks in boilerplate (menus, ads, etc.) are BAD. If
    the page marks up its article, only those blocks are considered, and both article boundaries
    count as GOOD neighbours, because a table or one-line article has no adjacent prose for context.
    """
    blocks = split_blocks(page)
    page_chars = sum(len(block.text) - block.link_chars for block in blocks)
    boilerplate_mask = [_is_boilerplate(block, page_chars, rules) for block in blocks]
    candidates = [
        block for block, excluded in zip(blocks, boilerplate_mask) if not excluded
    ]
    if article_blocks := _find_article_blocks(candidates, rules):
        blocks, boundary_label = article_blocks, BlockLabel.GOOD
        labels = [classify_block(block, rules, in_article=True) for block in blocks]
    else:
        boundary_label = BlockLabel.BAD
        labels = [
            BlockLabel.BAD if excluded else classify_block(b, rules)
            for b, excluded in zip(blocks, boilerplate_mask)
        ]
        _promote_longest_block(blocks, labels)
    _promote_headings(blocks, labels)
    keep_mask = classify_by_context(labels, boundary_label)
    return "\n\n".join(block.text for block, keep in zip(blocks, keep_mask) if keep)


def classify_block(
    block: Block, rules: BlockRules, in_article: bool = False
) -> BlockLabel:
    """Return a block's first-pass label. Within an article, only link density can make it BAD."""
    length = len(block.text)
    link_limit = (
        rules.max_article_link_density if in_article else rules.max_link_density
    )
    if block.link_chars > link_limit * length and not (
        in_article and block.tag == "h1"
    ):
        return BlockLabel.BAD
    if length < rules.short_below:
        is_sentence = block.tag == "p" and block.text.endswith((".", "!", "?"))
        return (
            BlockLabel.LIKELY
            if in_article or (is_sentence and not block.link_chars)
            else BlockLabel.SHORT
        )
    words = block.text.lower().split()
    density = sum(map(rules.stop_words.__contains__, words)) / len(words)
    if density >= rules.many_stop_words and length >= rules.long_from:
        return BlockLabel.GOOD
    return (
        BlockLabel.LIKELY
        if in_article or density >= rules.some_stop_words
        else BlockLabel.BAD
    )


def classify_by_context(
    labels: Sequence[BlockLabel], boundary_label: BlockLabel
) -> list[bool]:
    """Run the second pass and return whether to keep each block.

    LIKELY blocks are resolved first, and are kept if the nearest GOOD or BAD neighbour on either
    side is GOOD. SHORT blocks then require a GOOD neighbour on both sides. `boundary_label` acts as
    the label before the first block and after the last.
    """
    for target_label, combine in ((BlockLabel.LIKELY, any), (BlockLabel.SHORT, all)):
        preceding = _forward_fill_labels(labels, boundary_label)
        following = _forward_fill_labels(labels[::-1], boundary_label)[::-1]
        has_good_context = (
            combine(side is BlockLabel.GOOD for side in sides)
            for sides in zip(preceding, following)
        )
        labels = [
            (
                (BlockLabel.GOOD if is_good else BlockLabel.BAD)
                if label is target_label
                else label
            )
            for label, is_good in zip(labels, has_good_context)
        ]
    return [label is BlockLabel.GOOD for label in labels]


def _forward_fill_labels(
    labels: Sequence[BlockLabel], boundary_label: BlockLabel
) -> list[BlockLabel]:
    def fill_label(previous: BlockLabel, label: BlockLabel) -> BlockLabel:
        return label if label in (BlockLabel.GOOD, BlockLabel.BAD) else previous

    return list(accumulate(labels, fill_label, initial=boundary_label))[1:]


def _is_boilerplate(block: Block, page_chars: int, rules: BlockRules) -> bool:
    element = block.furniture
    if element is None or _is_page_wrapper(element, page_chars, rules):
        return False
    return not (element.is_header and _is_title(block))


def _is_title(block: Block) -> bool:
    """Check whether a block is an h1 in the main content. An h1 elsewhere may be the site name."""
    return block.tag == "h1" and block.zone >= ContentZone.MAIN


def _is_page_wrapper(
    element: BoilerplateElement, page_chars: int, rules: BlockRules
) -> bool:
    """Check whether apparent boilerplate wraps the content, e.g. a form or "has-sidebar" div."""
    has_most_text = element.chars >= max(page_chars / 2, rules.long_from)
    is_container = element.tag in ("article", "div", "form", "section")
    return element.holds_main or (
        is_container and element.holds_title and has_most_text
    )


def _find_article_blocks(blocks: list[Block], rules: BlockRules) -> list[Block]:
    """Return the highest-ranked content zone's blocks if it has the title or most of the prose."""
    zone = max((block.zone for block in blocks), default=ContentZone.UNMARKED)
    if zone is ContentZone.UNMARKED:
        return []
    candidates = [block for block in blocks if block.zone is zone or _is_title(block)]
    if (
        any(block.tag == "h1" and block.zone is zone for block in candidates)
        and len(candidates) > 1
    ):
        return candidates
    other_prose = (
        b
        for b in blocks
        if b.zone is not zone and classify_block(b, rules) is BlockLabel.GOOD
    )
    return (
        candidates
        if sum(len(b.text) for b in candidates) >= sum(len(b.text) for b in other_prose)
        else []
    )


def _promote_longest_block(blocks: list[Block], labels: list[BlockLabel]) -> None:
    """Promote the longest LIKELY block to GOOD if the page has no GOOD block."""
    likely_indices = [i for i, label in enumerate(labels) if label is BlockLabel.LIKELY]
    if likely_indices and BlockLabel.GOOD not in labels:
        labels[max(likely_indices, key=lambda i: len(blocks[i].text))] = BlockLabel.GOOD


def _promote_headings(blocks: list[Block], labels: list[BlockLabel]) -> None:
    """Promote SHORT headings that precede GOOD content to LIKELY.

    A heading belongs to the content after it, so it does not need a GOOD neighbour before it.
    """
    following = _forward_fill_labels(labels[::-1], BlockLabel.BAD)[::-1]
    for i, block in enumerate(blocks):
        if (
            labels[i] is BlockLabel.SHORT
            and block.tag in HEADINGS
            and following[i] is BlockLabel.GOOD
        ):
            labels[i] = BlockLabel.LIKELY
