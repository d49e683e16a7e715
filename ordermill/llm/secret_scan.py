"""Detect credentials in text, including those under any number of nested encodings."""

import re
from collections import deque
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from ordermill.llm.corpus import apply_text_udf, with_struct_fields
from ordermill.llm.secret_layers import DecodedLayer, Span, unwrap


class SecretRule(NamedTuple):
    """A detection rule: a bytes regex whose capture `group` must have at least `min_length` bytes.

    The reported span is that group, or the entire match if `whole_match` is set.
    """

    kind: str
    pattern: re.Pattern
    group: int = 0
    min_length: int = 1
    whole_match: bool = False


# Default rules: credential assignments, AWS access key ids and long hexadecimal strings.
RULES = (
    SecretRule(
        "assign",
        re.compile(
            rb"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.IGNORECASE,
        ),
        group=2,
        min_length=6,
    ),
    SecretRule("access", re.compile(rb"AKIA[A-Z0-9]{16,}")),
    SecretRule("hex", re.compile(rb"[0-9a-f]{24,}")),
)

_RESULT = (
    "secrets array<struct<kind string, start long, end long, encodings array<string>>>, "
    "fully_decoded boolean"
)


class _Layer(NamedTuple):
    """A decoded layer linked to its parent, `outer`, which is None for the original text."""

    decoded: DecodedLayer
    outer: "_Layer | None"

    def outwards(self) -> Iterator[DecodedLayer]:
        layer = self
        while layer.outer:
            yield layer.decoded
            layer = layer.outer

    def in_text(self, span: Span) -> Span:
        for decoded in self.outwards():
            span = decoded.locate(*span)
        return span


def scan_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    max_growth: int = 64,
    spare_bytes: int = 16 << 20,
) -> DataFrame:
    """Scan each full text and add a `secrets` column, sorted by start offset and then rule order.

    Each secret has a `kind`, a `start` and exclusive `end` in code points of the text, and its
    `encodings`, outermost first (empty for plaintext). URL and Unicode escapes, UTF-16, base64,
    gzip, zlib, bzip2 and xz are decoded recursively until no new layers appear. Null and empty
    texts have no secrets, and rows are scanned independently.

    To guard against decompression bombs, the total decoded size is limited to `max_growth` times
    the text size plus `spare_bytes`. If the limit is exceeded, `fully_decoded` is false and the
    document should be quarantined. The original text is always scanned in full.
    """
    result_type = to_arrow_type(StructType.fromDDL(_RESULT))

    def scan_batch(texts: pa.Array) -> pa.Array:
        raw_texts = texts.cast(pa.binary()).to_pylist()
        results = [
            scan_text(text, rules, max_growth * len(text) + spare_bytes)
            for text in raw_texts
        ]
        return pa.array(results, result_type)

    return with_struct_fields(docs, apply_text_udf("text", scan_batch, _RESULT))


def scan_text(
    text: bytes, rules: Sequence[SecretRule], byte_budget: int
) -> tuple[list[tuple], bool]:
    """Return the secrets in a UTF-8 text and whether its decoded layers fit in `byte_budget`."""
    findings: dict[tuple[int, int, int], list[str]] = {}
    # Deduplicate layers by content and source span. This breaks cycles and avoids rescanning when
    # two decoders give the same result in either order.
    seen = {(text, (0, len(text)))}
    worklist = deque(
        [_Layer(DecodedLayer("plain", text, lambda start, end: (start, end)), None)]
    )
    while worklist:
        layer = worklist.popleft()
        for rule_index, span in _matches(layer.decoded.data, rules):
            start, end = layer.in_text(span)
            findings.setdefault(
                (start, rule_index, end), [d.encoding for d in layer.outwards()][::-1]
            )
        for decoded in (
            unwrap(layer.decoded.data, byte_budget + 1) if byte_budget >= 0 else ()
        ):
            inner = _Layer(decoded, layer)
            dedup_key = (decoded.data, inner.in_text((0, len(decoded.data))))
            if decoded.data and dedup_key not in seen:
                seen.add(dedup_key)
                worklist.append(inner)
                byte_budget -= len(decoded.data)
            if byte_budget < 0:
                break
    char_offsets = _byte_to_char_offsets(
        text, {offset for start, _, end in findings for offset in (start, end)}
    )
    secrets = [
        (rules[rule_index].kind, char_offsets[start], char_offsets[end], encodings)
        for (start, rule_index, end), encodings in sorted(findings.items())
    ]
    return secrets, byte_budget >= 0


def _matches(data: bytes, rules: Sequence[SecretRule]) -> Iterator[tuple[int, Span]]:
    for rule_index, rule in enumerate(rules):
        for match in rule.pattern.finditer(data):
            start, end = match.span(rule.group)
            if end - start >= rule.min_length:
                yield rule_index, match.span() if rule.whole_match else (start, end)


def _byte_to_char_offsets(text: bytes, byte_offsets: set[int]) -> dict[int, int]:
    """Map each UTF-8 byte offset to the number of characters that start before it."""
    continuation_bytes = bytes(range(0x80, 0xC0))
    char_offsets, cursor, char_count = {}, 0, 0
    for offset in sorted(byte_offsets):
        char_count += len(text[cursor:offset].translate(None, continuation_bytes))
        char_offsets[offset], cursor = char_count, offset
    return char_offsets
