"""Queries that run each operator on its full input table in a folder, with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from ordermill.llm.byte_bpe import Vocabulary, encode_texts
from ordermill.llm.corpus import read_table
from ordermill.llm.decontamination import flag_contamination
from ordermill.llm.exact_dedup import mark_exact_copies, normalize_text
from ordermill.llm.html_extraction import extract_main_text
from ordermill.llm.jaccard_join import link_near_duplicates
from ordermill.llm.line_dedup import remove_repeated_chunks
from ordermill.llm.passage_dedup import remove_repeated_passages
from ordermill.llm.secret_scan import RULES, scan_secrets
from ordermill.llm.token_files import read_token_files, write_token_files
from ordermill.llm.tokenizing import resolve_tokenizer_path
from ordermill.llm.toxicity import score_toxicity, train_toxicity
from ordermill.sources.scratch import new_scratch_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
END_ID = 1


def token_files(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    tokenizers: str | None = None,
) -> DataFrame:
    """Write the documents to token files, then read them back and summarize each document."""
    target = target or new_scratch_path(spark, "token-files")
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizers)
    write_token_files(_read_documents(spark, folder), target, tokenizer_path, END_ID)
    return read_token_files(spark, target, as_bytes=True).select(
        "doc_id",
        "start",
        (length("ids") / 4).cast("long").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def byte_bpe(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of its token IDs and decoded bytes."""
    vocabulary = Vocabulary.from_ranks(resolve_tokenizer_path(BYTE_RANKS, tokenizers))
    return encode_texts(
        _read_documents(spark, folder), vocabulary, round_trip=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2("id_bytes", 256).alias("ids_sha256"),
        sha2("decoded_bytes", 256).alias("decoded_sha256"),
    )


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return counts and a digest of plaintext secrets, plus `spans` of all secrets, per document.

    Spans cover the full match, so an assignment's span includes both its name and its value.
    """

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(spans, ",")

    def count_secrets(kind: str) -> Column:
        return (
            size(F.filter(plaintext_secrets, lambda s: s["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    plaintext_secrets = F.filter(
        "secrets", lambda secret: size(secret["encodings"]) == 0
    )
    rules = [rule._replace(whole_match=True) for rule in RULES]
    return scan_secrets(_read_documents(spark, folder), rules).select(
        "doc_id",
        *(count_secrets(rule.kind) for rule in RULES),
        sha2(format_spans(plaintext_secrets), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        "fully_decoded",
    )


def decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark passage."""
    benchmark = read_table(spark, folder, "benchmark")
    return flag_contamination(_read_documents(spark, folder), benchmark).drop("text")


def passage_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate 50-word passages, keeping the first occurrence in the corpus."""
    return remove_repeated_passages(_read_documents(spark, folder))


def jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents using three-word shingles and a 0.9 Jaccard threshold."""
    linked = link_near_duplicates(
        _read_documents(spark, folder), shingle_words=3, threshold=0.9
    )
    return linked.select("doc_id", "n_shingles", "component_id", "n_links")


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document with the ID of its canonical copy and its normalized text digest."""
    docs = _read_documents(spark, folder).withColumn(
        "text_sha256", sha2(normalize_text("text"), 256)
    )
    return mark_exact_copies(docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def html_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text from each web page."""
    pages = read_table(spark, folder, "pages")
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Train a toxicity model, excluding the 20% `held_out` split, and score every document."""
    docs = _read_documents(spark, folder)
    labels = read_table(spark, folder, "labels")
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    model = train_toxicity(docs, labels.filter(~held_out))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate multi-line chunks, keeping the first occurrence in the corpus."""
    return remove_repeated_chunks(_read_documents(spark, folder))


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")
