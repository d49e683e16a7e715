"""Tests for the operators on the sample tables and for the five-stage corpus pipeline."""

import struct
import zlib
from hashlib import sha256
from itertools import accumulate
from random import Random

import duckdb
import pytest
from pyspark.sql.functions import length, lit
from tokenizers import Tokenizer

import corpus_pipeline
from ordermill.llm import queries, queries_sql
from ordermill.llm.__main__ import main
from ordermill.llm.corpus import read_table, stage
from ordermill.llm.tokenizing import resolve_tokenizer_path
from tests.llm.support import (
    collect_by_doc_id,
    generate_text,
    table,
    add_conflicting_columns,
)
from tests.support import to_multiset, values


@pytest.mark.parametrize("query", [queries.exact_dedup, queries.jaccard_join])
def test_query_matches_reference_sql(spark, medium_source, query):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{medium_source}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(getattr(queries_sql, query.__name__.upper()))
        result_df = query(spark, medium_source)
        assert (result_df.columns, to_multiset(result_df)) == (
            expected.columns,
            to_multiset(expected.fetchall()),
        )


def test_token_digests_match_reference_tokenizers(spark, small_source, vocabulary):
    docs = read_table(spark, small_source, "documents").sort("doc_id").collect()

    def pack_token_ids(tokenizer: Tokenizer, *suffix_ids: int) -> list[bytes]:
        ids = (
            [*tokenizer.encode(doc.text, add_special_tokens=False).ids, *suffix_ids]
            for doc in docs
        )
        return [struct.pack(f"<{len(sequence)}I", *sequence) for sequence in ids]

    packed_with_eos = pack_token_ids(
        Tokenizer.from_file(resolve_tokenizer_path(queries.WORD_TOKENIZER)), 1
    )
    offsets = accumulate((len(ids) // 4 for ids in packed_with_eos), initial=0)
    assert to_multiset(queries.token_files(spark, small_source)) == to_multiset(
        (doc.doc_id, offset, len(ids) // 4, zlib.crc32(ids))
        for doc, offset, ids in zip(docs, offsets, packed_with_eos)
    )
    assert to_multiset(queries.byte_bpe(spark, small_source)) == to_multiset(
        (
            doc.doc_id,
            len(ids) // 4,
            sha256(ids).hexdigest(),
            sha256(doc.text.encode()).hexdigest(),
        )
        for doc, ids in zip(
            docs, pack_token_ids(Tokenizer.from_str(vocabulary.definition))
        )
    )


def test_counts_and_digest_include_only_plaintext_secrets(spark, tmp_path):
    # Both credentials are fake.
    text = f"é token={'0123abcd' * 3} secret%3Dabcdef"
    table(spark, [text, None]).write.parquet(f"{tmp_path}/documents.parquet")
    plaintext_spans = "assign:2:32,hex:8:32"
    main(["secret_scan", str(tmp_path), f"{tmp_path}/result"])
    assert to_multiset(spark.read.parquet(f"{tmp_path}/result")) == to_multiset(
        [
            (
                0,
                1,
                0,
                1,
                sha256(plaintext_spans.encode()).hexdigest(),
                f"{plaintext_spans},assign:33:48",
                True,
            ),
            (1, 0, 0, 0, sha256().hexdigest(), "", True),
        ]
    )


def test_assignment_span_starts_at_key_and_min_length_applies_to_value(spark, tmp_path):
    # All credentials are fake.
    spans_by_text = {
        "😀 API_KEY' : 'abcdef'": "assign:2:20",
        "password = abcde": "",
        f"{'ab' * 12}apikey=abcdef": "hex:0:25,assign:24:37",
        f"AKIA{'X' * 11}TOKEN=abcdef": "access:0:20,assign:15:27",
    }
    table(spark, list(spans_by_text)).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = queries.secret_scan(spark, str(tmp_path)).select(
        "doc_id", "spans", "base_sha256"
    )
    assert to_multiset(result_df) == to_multiset(
        (doc_id, spans, sha256(spans.encode()).hexdigest())
        for doc_id, spans in enumerate(spans_by_text.values())
    )


def test_each_pipeline_stage_drops_only_expected_rows(spark, tmp_path):
    rng = Random(1)
    clean_texts = [generate_text(rng, 60) for _ in range(60)]
    benchmark_text = generate_text(rng, 20)
    multiline_text = "\n".join(generate_text(rng, 8) for _ in range(20))
    rows = [
        *enumerate(clean_texts),
        (100, multiline_text),
        (101, None),
        (102, ""),
        (None, generate_text(rng, 50_000)),
    ]
    rows += [
        (200 + n, f"{generate_text(rng, 30)} grumph {generate_text(rng, 9)} grumph")
        for n in range(20)
    ]
    rows += [
        (300, multiline_text),
        (301, f"{generate_text(rng, 200)}\n{multiline_text}"),
    ]
    rows += [
        (400, f"{clean_texts[0]} more"),
        (1, clean_texts[1]),
        (500, f"{generate_text(rng, 50)} {benchmark_text}"),
    ]
    labels = [(n, int(n >= 200)) for n in (*range(50), *range(200, 215))]
    spark.createDataFrame(labels, ["doc_id", "toxic"]).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    table(spark, [benchmark_text]).toDF("item_id", "text").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    passthrough_cols = dict.fromkeys(
        ["predicted", "removed_chunks", "contaminated"], lit("mine")
    )
    docs_df = add_conflicting_columns(table(spark, rows)).withColumns(
        passthrough_cols | {"n_chars": length("text")}
    )
    dropped_ids = []
    for name, transform in corpus_pipeline.STAGES[:-1]:
        input_df = docs_df
        docs_df = stage(transform(spark, docs_df, str(tmp_path)), name)
        assert docs_df.dtypes == input_df.dtypes
        dropped_ids.append(
            sorted(
                to_multiset(input_df.select("doc_id"))
                - to_multiset(docs_df.select("doc_id"))
            )
        )
    assert dropped_ids == [
        [(n,) for n in range(200, 220)],
        [(300,)],
        [(1,), (400,)],
        [(500,)],
    ]
    shortened_doc = collect_by_doc_id(docs_df)[301]
    assert shortened_doc.n_chars == len(shortened_doc.text) < len(dict(rows)[301])

    encoded_df = corpus_pipeline.encode(spark, docs_df, str(tmp_path))
    assert values(encoded_df.filter("round_trip"), "doc_id") == values(
        docs_df, "doc_id"
    )


def test_pipeline_returns_no_rows_for_empty_input(spark, small_source, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        read_table(spark, small_source, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
