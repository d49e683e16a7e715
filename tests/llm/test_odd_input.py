"""Contract tests for all operators: edge-case rows, passthrough columns and empty tables."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, unhex

from ordermill.llm.byte_bpe import decode_ids, encode_texts
from ordermill.llm.decontamination import flag_contamination
from ordermill.llm.exact_dedup import mark_exact_copies
from ordermill.llm.jaccard_join import link_near_duplicates
from ordermill.llm.line_dedup import remove_repeated_chunks
from ordermill.llm.passage_dedup import remove_repeated_passages
from ordermill.llm.secret_scan import scan_secrets
from ordermill.llm.toxicity import score_toxicity
from ordermill.llm.toxicity_model import fit
from ordermill.session import run_concurrently
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    table,
    add_conflicting_columns,
)

# One result column per operator.
RESULT_COLUMNS = "ids secrets contaminated removed_words n_links keep_id score removed_chunks".split()

ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    *enumerate(EDGE_CASE_TEXTS),
    (None, None),
    (None, "one"),
    (0, "other"),
]


@pytest.fixture(scope="module")
def operators(spark, vocabulary):
    benchmark_df = add_conflicting_columns(
        table(spark, ROWS).withColumnRenamed("doc_id", "item_id")
    )
    model = fit(pa.array(["clean"]), np.array([False]))
    return {
        "ids": lambda df: decode_ids(encode_texts(df, vocabulary), vocabulary),
        "secrets": scan_secrets,
        "contaminated": lambda df: flag_contamination(df, benchmark_df),
        "removed_words": remove_repeated_passages,
        "n_links": link_near_duplicates,
        "keep_id": mark_exact_copies,
        "score": lambda df: score_toxicity(df, model),
        "removed_chunks": remove_repeated_chunks,
    }


@pytest.mark.parametrize("result", RESULT_COLUMNS)
def test_preserves_all_rows_and_passthrough_columns(spark, operators, result):
    edge_case_df, empty_df = (
        add_conflicting_columns(table(spark, rows)).withColumn(result, lit("stale"))
        for rows in (ROWS, [])
    )
    rows, empty_output = run_concurrently(
        spark, lambda df: operators[result](df).collect(), [edge_case_df, empty_df]
    )
    assert empty_output == []
    assert Counter(row.doc_id for row in rows) == Counter(doc_id for doc_id, _ in ROWS)
    assert all(
        row[name] == f"my {name}" for row in rows for name in CONFLICTING_COLUMNS
    )
    assert all(
        row[result] != "stale" and row.__fields__.count(result) == 1 for row in rows
    )
    assert len({repr(row) for row in rows}) == len(
        set(ROWS)
    ), "repeated rows get equal results"


def test_invalid_utf8_is_read_as_replacement_characters(spark, operators):
    # The text is deliberately invalid UTF-8.
    docs_df = spark.range(1).select(unhex(lit("61FF62")).cast("string").alias("text"))
    assert operators["ids"](docs_df).select("decoded_text").first()[0] == "a\ufffdb"
