"""Train a toxicity classifier on labelled documents and score a corpus with it."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, char_length, col, xxhash64

from ordermill.llm.corpus import apply_text_udf, cache_per_worker, sanitize_utf8, stage
from ordermill.llm.toxicity_model import (
    ToxicityScorer,
    TrainingConfig,
    ToxicityModel,
    fit,
)

# Toxic texts are the minority class, so they may fill up to this fraction of the sample.
TOXIC_SHARE = 1 / 3
# Scoring batch size, in bytes of text.
PORTION = 1 << 19


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_sample_docs: int = 20_000,
    max_sample_chars: int = 16_000_000,
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Fit a model on the documents that have a row in `labels` (`doc_id`, `toxic` as 0 or 1).

    Training uses a hash-based sample of full texts, limited by `max_sample_docs` and
    `max_sample_chars`. Null labels and labels with no matching document are ignored. Identical
    texts are deduplicated and treated as toxic if at least half of their labels are toxic.
    """
    texts_df = docs.select(
        "doc_id", sanitize_utf8().alias("text"), xxhash64(sanitize_utf8()).alias("hash")
    )
    mean_labels_df = labels.groupBy("doc_id").agg(
        avg(col("toxic").cast("int")).alias("share")
    )
    labelled_df = stage(
        texts_df.select("doc_id", "hash", char_length("text").alias("chars"))
        .join(mean_labels_df.dropna(), "doc_id")
        .groupBy("hash", "chars")
        .agg((avg("share") >= 0.5).alias("toxic")),
        "labelled",
    )
    labels_by_hash = _sample_labels(labelled_df, max_sample_docs, max_sample_chars)
    hashes_df = docs.sparkSession.createDataFrame(
        pa.table({"hash": pa.array(labels_by_hash, pa.int64())})
    )
    sampled_df = texts_df.join(broadcast(hashes_df), "hash").select("hash", "text")
    examples = sampled_df.dropDuplicates(["hash"]).toArrow().sort_by("hash")
    is_toxic = np.array(
        [labels_by_hash[text_hash] for text_hash in examples["hash"].to_pylist()], bool
    )
    (base_rate,) = labelled_df.agg(avg(col("toxic").cast("int"))).first()
    return fit(examples["text"].combine_chunks(), is_toxic, config, base_rate)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity `score` from 0 to 1 and a `predicted` label (1 if `score` >= 0.5, else 0).

    Each text is scored in full, independently of other rows, and takes the score of its most toxic
    span. Texts that are null, empty or contain no words score 0.
    """
    get_scorer = cache_per_worker(docs.sparkSession, lambda: ToxicityScorer(model))
    score = apply_text_udf(
        "text", lambda texts: pa.array(get_scorer().scores(texts)), "double", PORTION
    )
    scored_df = docs.withColumn("score", score)
    return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def _sample_labels(
    labelled_df: DataFrame, max_docs: int, max_chars: int
) -> dict[int, bool]:
    """Draw a stratified sample within the size limits and return its labels keyed by text hash."""
    labels_by_hash, total_chars = {}, 0
    for label, max_fraction in ((True, TOXIC_SHARE), (False, 1)):
        class_df = labelled_df.filter(col("toxic") == label).orderBy("hash")
        for row in class_df.take(int(max_fraction * max_docs) - len(labels_by_hash)):
            if total_chars + row["chars"] <= max_fraction * max_chars:
                labels_by_hash[row["hash"]], total_chars = (
                    label,
                    total_chars + row["chars"],
                )
    return labels_by_hash
