"""Helpers for building small test corpora. All text in these tests is synthetic."""

import re
from random import Random
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Names the operators use internally, which could collide with a caller's columns.
CONFLICTING_COLUMNS = """_row _id _content _result _salt count length prefix digest slot bits edges open listed
    number first firsts size node group words item matched cut survives a.b""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t\r\n",
    "one",
    "It's  É\u0301 İstanbul ΟΔΟΣ, ß\u00a0 \u2003x\x00y \x1c\x85 z",
    "日本語のテキスト。👨\u200d👩\u200d👧 привет, мир!\r\n\r\n1234567 <|endoftext|> ",
    "x" * 3000,
    "again " * 400,
]


def table(spark: SparkSession, rows, partitions: int = 3) -> DataFrame:
    """Create a documents DataFrame from texts (numbered from 0) or (doc_id, text) pairs."""
    rows = [row if isinstance(row, tuple) else (n, row) for n, row in enumerate(rows)]
    return spark.createDataFrame(rows, "doc_id long, text string").coalesce(partitions)


def add_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select(
        "*", *[lit(f"my {name}").alias(name) for name in CONFLICTING_COLUMNS]
    )


def words(rng: Random, count: int, vocab_size: int = 5000) -> list[str]:
    """Generate random pronounceable nonsense words."""
    syllables = [consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiou"]
    word_ids = (rng.randrange(vocab_size) for _ in range(count))
    return [
        syllables[n % 60] + syllables[n // 60 % 60] + "nrs"[n // 3600 % 3]
        for n in word_ids
    ]


def generate_text(rng: Random, count: int, vocab_size: int = 5000) -> str:
    return " ".join(words(rng, count, vocab_size))


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def tokenize_on_whitespace(text: str | None) -> list[re.Match]:
    return list(re.finditer(r"[^ \t-\r]+", text or ""))


def collect_by_doc_id(df: DataFrame) -> dict:
    return {row["doc_id"]: row for row in df.collect()}
