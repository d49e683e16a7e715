"""Tests that token ids match the reference tokenizers and round-trip through decoding and files."""

from base64 import b64decode
from itertools import accumulate, pairwise
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from ordermill.llm import stream_vbyte
from ordermill.llm.byte_bpe import SPLIT_PATTERN, Vocabulary, decode_ids, encode_texts
from ordermill.llm.queries import BYTE_RANKS, WORD_TOKENIZER
from ordermill.llm.token_files import read_token_files, write_token_files
from ordermill.llm.tokenizing import BatchEncoder, resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    generate_text,
    table,
    add_conflicting_columns,
)
from tests.support import to_multiset

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\u00a0\u2003\u3000\x85\x1c'.,_-sStaZ19é\u0301İΣ日😀",
    "  ",
    "'ll",
    " the",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join), max_size=6
)


@pytest.fixture(scope="module")
def ranked():
    lines = Path(resolve_tokenizer_path(BYTE_RANKS)).read_bytes().splitlines()
    ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def word_ids():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def forgetful_encoders(vocabulary):
    definitions = (
        vocabulary.definition,
        Path(resolve_tokenizer_path(WORD_TOKENIZER)).read_text(),
    )
    encoders = [BatchEncoder(definition) for definition in definitions]
    for encoder in encoders:
        encoder.pieces.capacity = 300
    return encoders


def encoded(encoder: BatchEncoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@settings(max_examples=600)
@given(TEXTS)
def test_per_word_encoding_matches_full_text_encoding(
    forgetful_encoders, ranked, word_ids, texts
):
    for encoder, reference_encode in zip(
        forgetful_encoders, (ranked.encode_ordinary, word_ids)
    ):
        assert encoder.cuts_words
        assert encoded(encoder, texts) == [reference_encode(text) for text in texts]


def test_cross_word_merges_disable_word_splitting():
    vocabulary = {"f": 0, " ": 1, "t": 2, "f ": 3}
    encoder = BatchEncoder(Tokenizer(models.BPE(vocabulary, [("f", " ")])).to_str())
    assert not encoder.cuts_words
    assert encoded(encoder, ["f t", "", " t"]) == [[3, 2], [], [1, 2]]


def test_byte_bpe_matches_tiktoken_and_round_trips(spark, vocabulary, ranked):
    texts = [*EDGE_CASE_TEXTS, generate_text(Random(1), 400_000)]
    rows = collect_by_doc_id(
        decode_ids(encode_texts(table(spark, texts), vocabulary), vocabulary)
    )
    for doc_id, text in enumerate(texts):
        assert rows[doc_id].ids == ranked.encode_ordinary(text or "")
        assert rows[doc_id].decoded_text == (text or "")


def test_offsets_match_tokenizers_library(spark):
    path = resolve_tokenizer_path("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    for row in encode_texts(
        table(spark, EDGE_CASE_TEXTS), Vocabulary.from_json(path)
    ).collect():
        expected = tokenizer.encode(row.text or "")
        assert (row.ids, list(zip(row.starts, row.ends))) == (
            expected.ids,
            expected.offsets,
        )


def test_decode_preserves_bytes_of_truncated_utf8_character(spark, vocabulary, ranked):
    ids = [ranked.encode_single_token(bytes([byte])) for byte in "a€".encode()]
    ids_df = spark.createDataFrame(
        [(ids,), (ids[:-1],), ([],), (None,)], "ids array<int>"
    )
    decoded_df = decode_ids(ids_df, vocabulary).select("decoded_text", "decoded_bytes")
    assert to_multiset(decoded_df) == to_multiset(
        [("a€", "a€".encode()), ("a\ufffd", b"a\xe2\x82"), *[("", b"")] * 2]
    )


@pytest.mark.parametrize("unknown", [-1, 10**6, None])
def test_decode_rejects_unknown_token_id(spark, vocabulary, unknown):
    ids_df = spark.createDataFrame([([5, unknown],)], "ids array<int>").coalesce(1)
    with pytest.raises(Exception, match="the vocabulary has no id"):
        decode_ids(ids_df, vocabulary).collect()


def test_stream_vbyte_control_bytes_encode_value_lengths():
    control, data = stream_vbyte.encode(np.array([1, 256, 65536, 2**32 - 1, 255]))
    assert control.tolist() == [0b11_10_01_00, 0]
    assert (
        data.tobytes()
        == b"\x01" + b"\x00\x01" + b"\x00\x00\x01" + b"\xff" * 4 + b"\xff"
    )


@settings(max_examples=100)
@given(st.lists(st.integers(0, 2**32 - 1)))
def test_stream_vbyte_round_trips(values):
    streams = stream_vbyte.encode(np.array(values, np.uint32))
    assert stream_vbyte.decode(*streams, len(values)).tolist() == values


def test_token_files_store_all_rows_in_doc_id_order(spark, tmp_path, word_ids):
    rng = Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, 300) for _ in range(40)),
        generate_text(rng, 250_000),
    ]
    rows = list(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))
    rows += [rows[-2], (None, "no id")]
    docs_df = add_conflicting_columns(table(spark, rows))
    write_token_files(
        docs_df,
        str(tmp_path),
        resolve_tokenizer_path(WORD_TOKENIZER),
        1,
        shard_tokens=200_000,
    )

    rows.sort(key=lambda row: (row[0] is None, row[0]))
    ids = [[*word_ids(text), 1] for _, text in rows]
    expected = list(
        zip([doc_id for doc_id, _ in rows], accumulate(map(len, ids), initial=0), ids)
    )
    stored_rows = read_token_files(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, stored_rows), key=lambda row: row[1]) == expected

    ranks = spark.read.parquet(f"{tmp_path}/ranks").toArrow().sort_by("rank")
    occurrences = ranks["occurrences"].to_numpy()
    assert (np.diff(occurrences) <= 0).all() and occurrences.sum() == sum(map(len, ids))
    shards = list(tmp_path.glob("shards/*.bin"))
    assert len(shards) > 2
    assert sum(shard.stat().st_size for shard in shards) < 1.7 * occurrences.sum()


def test_reader_ignores_orphan_files_and_rejects_corrupt_shards(spark, tmp_path):
    output_dir = str(tmp_path / "with space")
    write_token_files(
        table(spark, ["some words"]),
        output_dir,
        resolve_tokenizer_path(WORD_TOKENIZER),
        70_000,
    )
    (shard,) = Path(output_dir).glob("shards/*.bin")
    shard.with_name("000000-lost.bin").write_bytes(b"left by a lost task")
    assert [row.ids[-1] for row in read_token_files(spark, output_dir).collect()] == [
        70_000
    ]

    shard.write_bytes(shard.read_bytes()[:-1])
    with pytest.raises(Exception, match="is damaged"):
        read_token_files(spark, output_dir).collect()


def test_empty_table_round_trips_through_token_files(spark, tmp_path):
    write_token_files(
        table(spark, []), str(tmp_path), resolve_tokenizer_path(WORD_TOKENIZER), 1
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []
