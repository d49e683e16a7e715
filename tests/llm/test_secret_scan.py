"""Tests for detecting plaintext and encoded secrets. All credentials here are fake."""

import base64
import bz2
import gzip
import lzma
import re
import tracemalloc
import zlib
from itertools import product
from random import Random
from urllib.parse import quote_from_bytes

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ordermill.llm import secret_scan
from ordermill.llm.secret_layers import DecodedLayer, unwrap
from ordermill.llm.secret_scan import RULES, scan_secrets, scan_text
from tests.llm.support import collect_by_doc_id, table

ACCESS_KEY = "AKIA" + "EXAMPLE0" * 2

ENCODERS = {
    "url": lambda data: b"".join(b"%%%02X" % byte for byte in data),
    "unicode": lambda data: b"".join(b"\\u%04x" % byte for byte in data),
    "base64": base64.b64encode,
    "base64 gzip": lambda data: base64.b64encode(gzip.compress(data * 2, mtime=0)),
    "base64 zlib": lambda data: base64.urlsafe_b64encode(
        zlib.compress(data + b" " * 50)
    ),
    "base64 bzip2": lambda data: base64.encodebytes(bz2.compress(data)),
    "url xz": lambda data: quote_from_bytes(lzma.compress(data + b" " * 200)).encode(),
    "base64 utf-16": lambda data: base64.b64encode(data.decode().encode("utf-16-le")),
}


def secrets(text: str) -> list[tuple]:
    findings, fully_decoded = scan_text(text.encode(), RULES, 1 << 24)
    assert fully_decoded
    return findings


def reference_secret_scan(text: str) -> list[tuple]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    findings = [
        (kind, *match.span(group), [])
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(findings, key=lambda secret: secret[1])


FRAGMENTS = r"token PassWord api_key ſecret AKIA 0123456789ab ABCDEFGH %3D \x41".split()


@settings(max_examples=500)
@given(
    st.lists(st.sampled_from([*FRAGMENTS, *"=: '\"é😀\n"]), max_size=30).map("".join)
)
def test_decoding_does_not_affect_plaintext_findings(text):
    assert [
        secret for secret in secrets(text) if not secret[3]
    ] == reference_secret_scan(text)


@pytest.mark.parametrize(("outer", "inner"), list(product(ENCODERS, repeat=2)))
def test_decodes_every_pair_of_nested_encodings(outer, inner):
    blob = ENCODERS[outer](
        ENCODERS[inner](f"key {ACCESS_KEY} ".encode()) + b" "
    ).decode()
    findings = [
        secret for secret in secrets(f"naïve 😀 {blob} end") if secret[0] == "access"
    ]
    assert findings and all(
        8 <= start < end <= 8 + len(blob) for _, start, end, _ in findings
    )
    assert f"{outer} {inner}".split() in [encodings for *_, encodings in findings]


@pytest.mark.parametrize(
    ("text", "covered"),
    [
        ("é ?q=1&password%3Dhunter%322&x", "hunter%322"),
        ("é password%25253Dhunter22 x", "hunter22"),
        ("é \\u0074oken: abc\\u0064ef x", "abc\\u0064ef"),
        ("é secret&#61;&quot;abcdef&quot;", "abcdef"),
        ("é ｔｏｋｅｎ＝ａｂｃｄｅｆ x", "ａｂｃｄｅｆ"),
        ("é pass\u200bword=abcdef", "abcdef"),
        ("é https://example.org/a/dG9rZW49YWJjZGVmIGFuZA==", "YWJjZGVm"),
    ],
)
def test_spans_map_to_encoded_source_characters(text, covered):
    assert [text[start:end] for _, start, end, _ in secrets(text)] == [covered]


def test_decoding_has_no_depth_limit():
    data = b"token=abcdef"
    for _ in range(20):
        data = base64.b64encode(data)
    assert [encodings for *_, encodings in secrets(data.decode())] == [["base64"] * 20]


@pytest.mark.parametrize("module", [gzip, zlib, bz2, lzma])
def test_long_stream_is_fully_decompressed_and_maps_to_source_span(module):
    content = Random(1).randbytes(20_000) + b" " * 300_000
    stream = module.compress(content)
    layers = unwrap(b"head " + stream + b" tail" * 500, 1 << 20)
    assert [layer.locate(0, 1) for layer in layers if layer.data == content] == [
        (5, 5 + len(stream))
    ]


@pytest.mark.parametrize(
    ("module", "encoding"), [(gzip, "gzip"), (bz2, "bzip2"), (lzma, "xz")]
)
def test_detects_secret_in_corrupt_stream(module, encoding):
    stream = bytearray(module.compress(f"key {ACCESS_KEY}{' ' * 200}".encode()))
    # Deliberately corrupt the stream's trailer.
    stream[-3] ^= 1
    findings = secrets(base64.b64encode(stream).decode())
    assert ("access", ["base64", encoding]) in [
        (kind, layers) for kind, *_, layers in findings
    ]


def test_false_positive_stream_header_does_not_copy_remaining_input():
    data = b"so we get x^2 + 1 here. " * 20 + b" " * 2_000_000
    tracemalloc.start()
    layers = list(unwrap(data, 1 << 30))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert not layers and peak_bytes < len(data) / 4


def test_cyclic_decoding_terminates(monkeypatch):
    def unwrap_by_reversing(data: bytes, limit: int):
        yield DecodedLayer(
            "mirror",
            data[::-1],
            lambda start, end: (len(data) - end, len(data) - start),
        )

    monkeypatch.setattr(secret_scan, "unwrap", unwrap_by_reversing)
    assert secrets("fedcba=nekot") == [("assign", 0, 6, ["mirror"])]


def test_flags_decompression_bomb_and_fully_scans_long_text(spark):
    decompression_bomb = base64.b64encode(bz2.compress(b" " * 3_000_000)).decode()
    texts = [
        f"{decompression_bomb} {ACCESS_KEY}",
        "é " * 1_500_000 + ACCESS_KEY,
        None,
        "1% incomprehensible",
    ]
    rows = collect_by_doc_id(scan_secrets(table(spark, texts), spare_bytes=1 << 20))
    assert [rows[n].fully_decoded for n in range(4)] == [False, True, True, True]
    start_offsets = [[secret.start for secret in rows[n].secrets] for n in range(4)]
    assert start_offsets == [[len(decompression_bomb) + 1], [3_000_000], [], []]
