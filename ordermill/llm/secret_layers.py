"""Decoders for encodings that can hide a secret. Each one finds and decodes matching byte spans."""

import bz2
import html
import lzma
import re
import unicodedata
import zlib
from binascii import a2b_base64, a2b_hex
from bisect import bisect_right
from collections.abc import Callable, Iterator
from typing import NamedTuple

Span = tuple[int, int]


class DecodedLayer(NamedTuple):
    """Decoded bytes, with a function that maps a decoded span back to its source span."""

    encoding: str
    data: bytes
    locate: Callable[[int, int], Span]


_PERCENT = re.compile(rb"%[0-9A-Fa-f]{2}")
_UNICODE = re.compile(
    rb"""\\(?:u[0-9A-Fa-f]{4}|u\{[0-9A-Fa-f]{1,5}\}|U000[0-9A-Fa-f]{5}|x[0-9A-Fa-f]{2})
    | &(?:\#[0-9]{1,7}|\#[xX][0-9A-Fa-f]{1,6}|amp|apos|quot|colon|equals);
    | \xef(?:\xbc[\x81-\xbf]|\xbd[\x80-\x9e]|\xbb\xbf)  # full-width ASCII, byte order mark
    | \xe2(?:\x80[\x8b-\x8d]|\x81\xa0)                  # zero-width characters
    """,
    re.VERBOSE,
)
_UTF_16 = re.compile(rb"(?:[\t-~]\x00){11,}[\t-~]?")
# Sixteen characters encode the shortest secret, such as "token=" plus a six-byte value.
_BASE64 = re.compile(rb"[\w+/-]{16,}(?:(?<=[\w+/-]{60})\r?\n[\w+/-]+)*")
_URL_SAFE = bytes.maketrans(b"-_", b"+/")
_PRINTABLE_RUN = re.compile(rb"[\x00\t-\r -~]{12}")
_COMPRESSION_MAGIC = re.compile(
    rb"\x1f\x8b\x08|\x78[\x01\x5e\x9c\xda]|BZh[1-9]1AY|\xfd7zXZ\x00"
)
# Keyed by the first byte of each format's magic number.
_DECOMPRESSORS = {
    0x1F: ("gzip", lambda: zlib.decompressobj(wbits=31)),
    0x78: ("zlib", zlib.decompressobj),
    0x42: ("bzip2", bz2.BZ2Decompressor),
    0xFD: ("xz", lambda: lzma.LZMADecompressor(memlimit=1 << 27)),
}
# Decompressors copy any unused input, so feed them small chunks.
_CHUNK_BYTES = 1024


def unwrap(data: bytes, max_bytes: int) -> Iterator[DecodedLayer]:
    """Yield all layers from one decoding pass, decompressing at most `max_bytes` per stream."""
    yield from _decode_escaped_lines(
        data, "url", _PERCENT, lambda escape: a2b_hex(escape[1:])
    )
    yield from _decode_escaped_lines(data, "unicode", _UNICODE, _normalize_to_ascii)
    yield from _decode_utf16(data)
    yield from _decode_base64(data)
    yield from _decode_compressed(data, max_bytes)


def _decode_escaped_lines(
    data: bytes, encoding: str, pattern: re.Pattern, unescape: Callable[[bytes], bytes]
) -> Iterator[DecodedLayer]:
    """Decode each line containing an escape in full, since a secret may be only partly escaped."""
    end = 0
    while match := pattern.search(data, end):
        start = data.rfind(b"\n", 0, match.start()) + 1
        end = data.find(b"\n", match.end())
        end = len(data) if end < 0 else end
        yield DecodedLayer(
            encoding, *_substitute_with_span_map(data, (start, end), pattern, unescape)
        )


def _substitute_with_span_map(
    data: bytes, span: Span, pattern: re.Pattern, replace: Callable[[bytes], bytes]
) -> tuple[bytes, Callable[[int, int], Span]]:
    """Replace every match in `span`, returning the result and a mapping back to source spans."""
    result, cursor = bytearray(), span[0]
    # Per replacement: its start in the result, and (end in the result, source start, source end).
    starts, replacements = [0], [(0, cursor, cursor)]
    for match in pattern.finditer(data, *span):
        result += data[cursor : match.start()]
        starts.append(len(result))
        result += replace(match[0])
        replacements.append((len(result), *match.span()))
        cursor = match.end()
    result += data[cursor : span[1]]

    def to_source_span(position: int) -> Span:
        end, source_start, source_end = replacements[bisect_right(starts, position) - 1]
        source_offset = source_end + position - end
        return (
            (source_start, source_end)
            if position < end
            else (source_offset, source_offset + 1)
        )

    return bytes(result), lambda start, end: (
        to_source_span(start)[0],
        to_source_span(end - 1)[1],
    )


def _normalize_to_ascii(escape: bytes) -> bytes:
    if escape.startswith(b"\\x"):
        return a2b_hex(escape[2:])
    if escape.startswith(b"\\"):
        return chr(int(escape[2:].strip(b"{}"), 16)).encode(errors="replace")
    if escape.startswith(b"&"):
        return html.unescape(escape.decode()).encode()
    return unicodedata.normalize("NFKC", escape.decode()).encode("ascii", "ignore")


def _decode_utf16(data: bytes) -> Iterator[DecodedLayer]:
    """Decode ASCII text stored as UTF-16 in either byte order."""
    for match in _UTF_16.finditer(data) if b"\0" in data else ():
        base = match.start()
        yield DecodedLayer(
            "utf-16",
            match[0][::2],
            lambda start, end, base=base: (base + 2 * start, base + 2 * end - 1),
        )


def _decode_base64(data: bytes) -> Iterator[DecodedLayer]:
    """Decode base64 at all four alignments, since a match may have a prefix such as a path."""
    for match in _BASE64.finditer(data):
        if match[0].isalpha() and match[0][1:].islower():
            continue
        encoded, locate = _substitute_with_span_map(
            data, match.span(), re.compile(rb"\r?\n"), lambda _: b""
        )
        encoded = encoded.translate(_URL_SAFE)
        for offset in range(4):
            aligned = encoded[
                offset : len(encoded) - ((len(encoded) - offset) % 4 == 1)
            ]
            decoded = a2b_base64(aligned + b"==")
            if (
                _PRINTABLE_RUN.search(decoded)
                or _COMPRESSION_MAGIC.search(decoded)
                or _UNICODE.search(decoded)
            ):
                yield DecodedLayer(
                    "base64",
                    decoded,
                    lambda start, end, base=offset, locate=locate: locate(
                        base + 4 * start // 3, base + (4 * end + 2) // 3
                    ),
                )


def _decode_compressed(data: bytes, max_bytes: int) -> Iterator[DecodedLayer]:
    """Decompress embedded streams. Every decompressed span maps to the whole compressed stream.

    A corrupt stream is retried byte by byte to recover the data before the corruption. Corrupt zlib
    streams are skipped, because the two-byte zlib header also occurs by chance.
    """
    position = 0
    while match := _COMPRESSION_MAGIC.search(data, position):
        encoding, create_decompressor = _DECOMPRESSORS[match[0][0]]
        decompressor = create_decompressor()
        source = memoryview(data)[match.start() :]
        decompressed, consumed, is_corrupt = _decompress_stream(
            decompressor, source, max_bytes, _CHUNK_BYTES
        )
        if is_corrupt and encoding == "zlib":
            decompressed = b""
        elif is_corrupt:
            decompressed, consumed, _ = _decompress_stream(
                create_decompressor(), source, max_bytes, 1
            )
        span = (match.start(), match.start() + consumed)
        if decompressed:
            yield DecodedLayer(
                encoding, decompressed, lambda start, end, span=span: span
            )
        position = span[1] if decompressor.eof else match.end()


def _decompress_stream(
    decompressor, source: memoryview, max_bytes: int, chunk_bytes: int
) -> tuple[bytes, int, bool]:
    """Decompress `source` in chunks. Return the output, bytes consumed and whether it failed."""
    decompressed, consumed = bytearray(), 0
    while (
        consumed < len(source)
        and len(decompressed) < max_bytes
        and not decompressor.eof
    ):
        chunk = source[consumed : consumed + chunk_bytes]
        try:
            decompressed += decompressor.decompress(
                chunk, max_bytes - len(decompressed)
            )
        except (zlib.error, lzma.LZMAError, OSError):
            return bytes(decompressed), consumed, True
        consumed += len(chunk) - len(decompressor.unused_data)
    return bytes(decompressed), consumed, False
