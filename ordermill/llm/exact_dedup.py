"""Exact deduplication in stages: compare by length, then prefix hash, then full-text hash."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    lit,
    octet_length,
    sha2,
    shiftrightunsigned,
    struct,
    substring,
    translate,
    unhex,
    xxhash64,
)

from ordermill.llm.corpus import null_to_empty, stage, unpack_rows
from ordermill.operators.joins import skew_aware_join

# Maximum number of 64-bit rows in the candidate bitmap, regardless of corpus size.
SIEVE_ROWS = 1 << 21


def normalize_text(text: Column | str) -> Column:
    """Lowercase ASCII letters only, and convert null to an empty string."""
    return translate(null_to_empty(text), ascii_uppercase, ascii_lowercase)


def mark_exact_copies(docs: DataFrame, prefix_chars: int = 128) -> DataFrame:
    """Add `keep_id`, `group_size` and `kept`, marking each duplicate group's largest id as kept.

    Texts are compared after `normalize_text`, so null and empty texts form one group. Identical
    rows each count towards `group_size`, and are all `kept` if their id is. A row with a null id is
    kept only if every id in its group is null.

    A text is fully scanned and hashed only if another text may share its length and its first
    `prefix_chars` characters. All other rows are marked unique without being shuffled.
    """
    text = null_to_empty("_row.text")
    rows = docs.select(struct("*").alias("_row")).select(
        "_row",
        col("_row.doc_id").alias("doc_id"),
        octet_length(text).alias("length"),
        xxhash64(normalize_text(substring(text, 1, prefix_chars))).alias("prefix"),
    )
    flagged = _flag_candidates(rows, _find_candidate_groups(rows))
    unique_rows = flagged.filter(~col("survives")).select(
        "_row", col("doc_id").alias("keep_id"), lit(1).cast("long").alias("group_size")
    )

    digest = unhex(sha2(normalize_text(text), 256)).alias("digest")
    hashed = flagged.filter("survives").select("_row", "doc_id", digest)
    digests = stage(hashed.drop("_row"), "digests")
    groups = digests.groupBy("digest").agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    grouped = skew_aware_join(hashed, groups, "digest", skew_from=digests).select(
        *unique_rows.columns
    )
    return unpack_rows(
        unique_rows.unionByName(grouped),
        keep_id=col("keep_id"),
        group_size=col("group_size"),
        kept=col("_row.doc_id").eqNullSafe(col("keep_id")),
    )


def _find_candidate_groups(rows: DataFrame) -> DataFrame:
    """Return the (`length`, `prefix`) pairs shared by more than one row."""
    fingerprints = stage(rows.select("length", "prefix"), "outlines")
    shared_lengths = _find_duplicate_keys(fingerprints, "length")
    return _find_duplicate_keys(
        skew_aware_join(fingerprints, shared_lengths, "length", "semi"),
        "length",
        "prefix",
    )


def _find_duplicate_keys(rows: DataFrame, *columns: str) -> DataFrame:
    return rows.groupBy(*columns).count().filter(col("count") > 1).drop("count")


def _flag_candidates(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Add a `survives` flag that is true for all rows in `groups`, with possible false positives.

    Joining on the groups directly would shuffle every text, so they are broadcast as a size-capped
    bitmap. A fuller bitmap causes more unnecessary hashing but does not affect the final result.
    """
    key_hash = xxhash64("length", "prefix")
    slot = shiftrightunsigned(key_hash, 6) % SIEVE_ROWS
    bit = call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = stage(
        groups.groupBy(slot.alias("slot")).agg(bit_or(bit).alias("bits")), "sieve"
    )
    is_candidate = coalesce(col("bits").bitwiseAND(bit), lit(0)) != 0
    joined = rows.withColumn("slot", slot).join(broadcast(bitmap), "slot", "left")
    return joined.withColumn("survives", is_candidate)
