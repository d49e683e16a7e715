"""Byte-level BPE: encode text to token ids with character offsets, and decode ids to text."""

from base64 import b64decode
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from ordermill.llm.arrays import (
    to_binary_array,
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    flatten_lists,
    iter_batch_slices,
    ranges,
    flatten_texts,
)
from ordermill.llm.corpus import apply_text_udf, cache_per_worker, with_struct_fields
from ordermill.llm.tokenizing import BatchEncoder

# Pre-tokenization pattern: splits into contractions, letters, digits, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Batch size (token ids or bytes of text) and word-to-ids cache limit (bytes of cached words).
BPE_BATCH_SIZE = 1 << 19
MAX_CACHE_BYTES = 3 << 20


def _build_byte_to_unicode() -> list[str]:
    """Map each byte to its own character if visible, else to the next code point from U+0100."""
    fallbacks = iter(range(256, 512))
    return [
        chr(b if b != 32 and chr(b).isprintable() else next(fallbacks))
        for b in range(256)
    ]


BYTE_TO_UNICODE = _build_byte_to_unicode()


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON `definition`, with token bytes (`data`) and offsets (`bounds`) by id."""

    definition: str
    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_json(cls, path: str) -> "Vocabulary":
        """Load a byte-level tokenizer from a `tokenizers` JSON file. It must not alter the text."""
        return cls._of(Tokenizer.from_file(path))

    @classmethod
    def from_ranks(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a `.tiktoken` file with one base64-encoded token and its rank per line.

        The format has no merge list, so merges are inferred: adjacent tokens merge if their
        concatenation is in the vocabulary, lowest rank first.
        """
        lines = (
            line.split(" ") for line in Path(path).read_text().splitlines() if line
        )
        ranks = {
            "".join(BYTE_TO_UNICODE[byte] for byte in b64decode(token)): int(rank)
            for token, rank in lines
        }
        merges = [
            (token[:split_at], token[split_at:])
            for token in sorted(ranks, key=ranks.get)
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        ]
        tokenizer = Tokenizer(models.BPE(ranks, merges, ignore_merges=True))
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
            [
                pre_tokenizers.Split(Regex(pattern), "isolated"),
                pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
            ]
        )
        return cls._of(tokenizer)

    @classmethod
    def _of(cls, tokenizer: Tokenizer) -> "Vocabulary":
        unicode_to_byte = {
            character: byte for byte, character in enumerate(BYTE_TO_UNICODE)
        }
        base_vocab = tokenizer.get_vocab(with_added_tokens=False)
        tokens = {
            i: bytes(unicode_to_byte[c] for c in token)
            for token, i in base_vocab.items()
        }
        tokens |= {
            i: t.content.encode()
            for i, t in tokenizer.get_added_tokens_decoder().items()
        }
        ordered_tokens = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        return cls(tokenizer.to_str(), *flatten_texts(pa.array(ordered_tokens)))


def encode_texts(
    docs: DataFrame, vocabulary: Vocabulary, round_trip: bool = False
) -> DataFrame:
    """Tokenize each text without truncation, adding token `ids` and offsets `starts` and `ends`.

    Offsets are in code points, and ends are exclusive. If a character is split across tokens, each
    token spans the whole character. Null or empty text produces empty lists. Special tokens are
    never emitted.

    `round_trip` also adds `id_bytes` (the ids as little-endian uint32) and `decoded_bytes`, which
    matches the output of `decode_ids` but avoids a second Python worker per task.
    """
    definition = vocabulary.definition
    get_encoder = cache_per_worker(
        docs.sparkSession, lambda: BatchEncoder(definition, MAX_CACHE_BYTES)
    )
    token_table = (vocabulary.data, vocabulary.bounds)

    def encode_batch(texts: pa.Array) -> pa.Array:
        ids, row_offsets = get_encoder().encode(texts)
        fields = _with_offsets(texts, ids, row_offsets, np.diff(token_table[1]))
        if round_trip:
            fields["id_bytes"] = to_binary_array(ids.astype("<u4"), 4 * row_offsets)
            fields["decoded_bytes"] = _ids_to_bytes(fields["ids"], *token_table)
        return to_struct_array(**fields)

    schema = "ids array<int>, starts array<int>, ends array<int>"
    schema += ", id_bytes binary, decoded_bytes binary" if round_trip else ""
    return with_struct_fields(
        docs, apply_text_udf("text", encode_batch, schema, BPE_BATCH_SIZE)
    )


def decode_ids(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's `ids`, adding `decoded_bytes` and `decoded_text` columns.

    Token bytes are concatenated before UTF-8 decoding, so characters split across tokens are
    restored. If the ids start or end mid-character, the text contains U+FFFD but the bytes remain
    exact. Null lists are treated as empty; a null or out-of-vocabulary id fails the job.
    """
    broadcast = df.sparkSession.sparkContext.broadcast(
        (vocabulary.data, vocabulary.bounds)
    )

    @arrow_udf("binary")
    def decode_batch(id_lists: pa.Array) -> pa.Array:
        slices = iter_batch_slices(id_lists, BPE_BATCH_SIZE)
        return pa.concat_arrays(
            [_ids_to_bytes(id_lists[s], *broadcast.value) for s in slices]
        )

    with_bytes = df.withColumn("decoded_bytes", decode_batch("ids"))
    text = make_valid_utf8(col("decoded_bytes").cast("string"))
    return with_bytes.withColumn("decoded_text", text)


def _with_offsets(
    texts: pa.Array, ids: np.ndarray, row_offsets: np.ndarray, token_sizes: np.ndarray
) -> dict[str, pa.Array]:
    """Derive character offsets from token byte lengths; tokens must cover the text without gaps."""
    data, text_offsets = flatten_texts(texts)
    char_offsets = np.zeros(len(data) + 1, np.int32)
    np.cumsum((data & 0xC0) != 0x80, dtype=np.int32, out=char_offsets[1:])
    byte_offsets = lengths_to_offsets(token_sizes[ids])
    if not np.array_equal(byte_offsets[row_offsets], text_offsets):
        raise ValueError(
            "the tokenizer drops or adds bytes, so its ids cannot be decoded"
        )
    doc_starts = np.repeat(char_offsets[text_offsets[:-1]], np.diff(row_offsets))
    return {
        "ids": to_list_array(ids, row_offsets),
        "starts": to_list_array(
            char_offsets[byte_offsets[:-1] + 1] - 1 - doc_starts, row_offsets
        ),
        "ends": to_list_array(char_offsets[byte_offsets[1:]] - doc_starts, row_offsets),
    }


def _ids_to_bytes(
    id_lists: pa.Array, data: np.ndarray, token_offsets: np.ndarray
) -> pa.Array:
    ids, row_offsets = flatten_lists(id_lists)
    unknown_ids = ids[~((ids >= 0) & (ids < len(token_offsets) - 1))]
    if len(unknown_ids):
        raise ValueError(f"the vocabulary has no id {unknown_ids[0]}")
    starts = token_offsets[ids]
    sizes = token_offsets[ids + 1] - starts
    return to_binary_array(
        data[ranges(starts, sizes)], lengths_to_offsets(sizes)[row_offsets]
    )
