"""From raw documents to token ids: filter, deduplicate, decontaminate and encode a corpus.

    python corpus_pipeline.py FOLDER OUTPUT

FOLDER contains `documents.parquet`, `labels.parquet` and `benchmark.parquet`. Each stage consumes
the previous stage's output, and all but the last preserve their input columns, regardless of name.
Empty input produces empty output. Null text is treated as an empty string, and no stage drops a
document just because its text is missing.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import char_length, col, size, struct, when

from ordermill.llm.byte_bpe import Vocabulary, encode_texts
from ordermill.llm.corpus import null_to_empty, read_table, stage, unpack_rows
from ordermill.llm.decontamination import flag_contamination
from ordermill.llm.jaccard_join import drop_near_duplicates
from ordermill.llm.line_dedup import remove_repeated_chunks
from ordermill.llm.queries import BYTE_RANKS
from ordermill.llm.tokenizing import resolve_tokenizer_path
from ordermill.llm.toxicity import score_toxicity, train_toxicity
from ordermill.session import build_session
from ordermill.sources.scratch import tidying


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labelled documents and drop documents it predicts are toxic.

    If there are no toxic training examples, all documents are kept.
    """
    model = train_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return unpack_rows(
        score_toxicity(_pack_rows(docs), model).filter(col("predicted") == 0)
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate line chunks, keeping the first occurrence; drop documents this leaves blank."""
    is_changed = col("removed_chunks") > 0
    deduped = remove_repeated_chunks(_pack_rows(docs)).filter(
        ~is_changed | col("text").rlike(r"\S")
    )
    updates = {"text": col("text")}
    if "n_chars" in docs.columns:
        length = char_length("text").cast(docs.schema["n_chars"].dataType)
        updates["n_chars"] = when(is_changed, length).otherwise(col("_row.n_chars"))
    return unpack_rows(deduped, **updates)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id row per near-duplicate cluster (Jaccard >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    flagged = flag_contamination(
        _pack_rows(docs), read_table(spark, sf_dir, "benchmark")
    )
    return unpack_rows(flagged.filter(~col("contaminated")))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token `ids`, token count and round-trip decoding check."""
    vocabulary = Vocabulary.from_ranks(resolve_tokenizer_path(BYTE_RANKS))
    return encode_texts(
        docs.select("doc_id", "text"), vocabulary, round_trip=True
    ).select(
        "doc_id",
        "ids",
        size("ids").cast("long").alias("n_tokens"),
        (col("decoded_bytes") == null_to_empty().cast("binary")).alias("round_trip"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the documents in `sf_dir`.

    Each stage's output is materialized as Parquet, and its intermediate tables are deleted.
    """
    docs = read_table(spark, sf_dir, "documents")
    with tidying() as keep_only:
        for name, transform in STAGES:
            docs = stage(transform(spark, docs, sf_dir), name)
            keep_only(docs)
    return docs


def main() -> None:
    """Parse the command-line arguments and run the pipeline."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "folder", help="folder with the documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the token ids, as Parquet")
    args = parser.parse_args()
    run(build_session(), args.folder).write.parquet(args.output)


def _pack_rows(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and pack all columns into `_row` to avoid name collisions."""
    return docs.select("doc_id", "text", struct("*").alias("_row"))


if __name__ == "__main__":
    main()
