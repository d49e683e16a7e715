"""Split an HTML page into text blocks, tolerating malformed markup."""

import html
import re
from collections import Counter
from dataclasses import dataclass
from enum import IntEnum
from typing import NamedTuple


def _parse_name_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML elements grouped by layout role.
HEADINGS = _parse_name_set("h1 h2 h3 h4 h5 h6")
BLOCK_TAGS = HEADINGS | _parse_name_set(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr legend li main menu nav ol p pre section summary
    table tbody td tfoot th thead tr ul"""
)
VOID_TAGS = _parse_name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
RAW_TAGS = _parse_name_set(
    "iframe noembed noframes noscript script style textarea title"
)
HIDDEN_TAGS = _parse_name_set(
    "audio button canvas datalist object select svg template video"
)
BOILERPLATE_TAGS = _parse_name_set("aside dialog footer form header menu nav")
# Elements that are implicitly closed by the next start tag from the same group.
SIBLING_TAG_GROUPS = (
    _parse_name_set("li"),
    _parse_name_set("dd dt"),
    _parse_name_set("td th"),
    _parse_name_set("tr"),
)

# Keywords in a class, id or role that indicate boilerplate or main content.
BOILERPLATE_KEYWORDS = _parse_name_set(
    """ad ads adsbygoogle advert advertisement adverts alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies copyright dialog disqus footer gdpr
    header masthead menu modal nav navbar navigation newsletter notice pagination popup promo
    related replies reply share sharing sidebar social sponsor sponsored subscribe toolbar widget"""
)
CONTENT_KEYWORDS = _parse_name_set("article content entry main post story")

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
    | <(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)
    | <[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_RAW_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in RAW_TAGS
}
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{100,};?")


class ContentZone(IntEnum):
    """How explicitly the markup identifies a region as main content."""

    UNMARKED = 0
    NAMED = 1
    MAIN = 2
    ARTICLE = 3


@dataclass
class BoilerplateElement:
    """An element marked as boilerplate (menu, ad, etc.), with a summary of its contents."""

    tag: str
    is_header: bool
    chars: int = 0
    holds_title: bool = False
    holds_main: bool = False


class Block(NamedTuple):
    """Text between two block boundaries. `tag` is the innermost enclosing block-level tag."""

    text: str
    link_chars: int
    tag: str
    zone: ContentZone
    furniture: BoilerplateElement | None


class _Element(NamedTuple):
    tag: str
    block_tag: str
    zone: ContentZone
    furniture: BoilerplateElement | None
    is_link: bool
    is_unseen: bool


def split_blocks(page: str) -> list[Block]:
    """Return a page's visible blocks in order, with entities decoded and whitespace collapsed."""
    parser, position = _BlockParser(), 0
    while markup := _MARKUP.search(page, position):
        parser.read_text(page[position : markup.start()])
        position = markup.end()
        closing_slash, tag, attributes = markup.groups()
        tag = tag and tag.lower()
        if closing_slash:
            parser.close(tag)
        elif tag in RAW_TAGS and not attributes.endswith("/"):
            position = _RAW_END[tag].search(page, position).start()
        elif tag:
            parser.open(tag, attributes)
    parser.read_text(page[position:])
    parser.end_block()
    return parser.blocks


class _BlockParser:
    """Tracks open elements and buffers text until the current block ends."""

    def __init__(self):
        self.blocks: list[Block] = []
        self.stack = [_Element("", "", ContentZone.UNMARKED, None, False, False)]
        self.open_tags = Counter()
        self.parts = []
        self.link_chars = 0
        self.after_break = False

    def read_text(self, text: str) -> None:
        if not text or self.stack[-1].is_unseen:
            return
        if "&" in text:
            text = html.unescape(_OVERSIZED_CHAR_REF.sub("\ufffd", text))
        self.parts.append(text)
        self.after_break &= text.isspace()
        if self.stack[-1].is_link:
            self.link_chars += len(" ".join(text.split()))

    def open(self, tag: str, attributes: str) -> None:
        if tag == "br":
            if self.after_break:
                self.end_block()
            self.parts.append(" ")
            self.after_break = True
        elif tag == "a":
            self.close("a")
        elif tag in BLOCK_TAGS:
            self.end_block()
            enclosing_tag = self.stack[-1].block_tag
            if enclosing_tag == "p" or any(
                enclosing_tag in group and tag in group for group in SIBLING_TAG_GROUPS
            ):
                self.close(enclosing_tag)
        is_self_closing = attributes == "/" or attributes.endswith((" /", '"/', "'/"))
        if tag not in VOID_TAGS and not is_self_closing:
            self.stack.append(_build_element(tag, attributes, self.stack[-1]))
            self.open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        while self.open_tags[tag]:
            if self.stack[-1].tag in BLOCK_TAGS:
                self.end_block()
            closed_tag = self.stack.pop().tag
            self.open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break

    def end_block(self) -> None:
        if not self.parts:
            return
        if text := " ".join("".join(self.parts).split()):
            _, tag, zone, boilerplate, *_ = self.stack[-1]
            self.blocks.append(Block(text, self.link_chars, tag, zone, boilerplate))
            if boilerplate:
                boilerplate.chars += len(text) - self.link_chars
                boilerplate.holds_title |= tag == "h1"
        self.parts, self.link_chars, self.after_break = [], 0, False


def _build_element(tag: str, attributes: str, parent: _Element) -> _Element:
    """Build an element from its tag, its attributes and the state inherited from its parent."""
    attr_map, keywords = {}, frozenset()
    if attributes and tag not in ("html", "body"):
        attr_map = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(attributes)
        }
        identifiers = " ".join(
            attr_map.get(name, "") for name in ("class", "id", "role", "itemprop")
        )
        keywords = {word.lower() for word in _NAME_WORD.findall(identifiers)}

    is_block = tag in BLOCK_TAGS
    is_boilerplate = tag in BOILERPLATE_TAGS or not BOILERPLATE_KEYWORDS.isdisjoint(
        keywords
    )
    is_hidden = (
        tag in HIDDEN_TAGS or "hidden" in attr_map or (is_boilerplate and not is_block)
    )
    is_hidden |= "style" in attr_map and bool(_INVISIBLE.search(attr_map["style"]))
    is_header = tag == "header" or BOILERPLATE_KEYWORDS & keywords == {"header"}
    boilerplate = (
        BoilerplateElement(tag, is_header) if is_boilerplate else parent.furniture
    )
    zone = ContentZone.UNMARKED
    if tag == "article":
        zone = ContentZone.ARTICLE
    elif tag == "main" or attr_map.get("role") == "main":
        zone = ContentZone.MAIN
        if boilerplate:
            boilerplate.holds_main = True
    elif is_block and not CONTENT_KEYWORDS.isdisjoint(keywords):
        zone = ContentZone.NAMED
    return _Element(
        tag,
        tag if is_block else parent.block_tag,
        max(zone, parent.zone),
        boilerplate,
        parent.is_link or (tag == "a" and "href" in attr_map),
        parent.is_unseen or is_hidden,
    )
