"""Read and write a tokenized corpus as compact binary files, sorted by document id.

Token ids are replaced by their frequency rank, so the most frequent take one byte, and are encoded
with Stream VByte. The folder layout is:

- `ranks/`: Parquet with each `token_id`, its `rank` and its `occurrences`.
- `shards/*.bin`: consecutive blocks. Each has a header (`_HEADER_FORMAT`), one `_DOCUMENT_DTYPE`
  record per document, the control bytes and the data bytes. All numbers are little-endian.
- `index/`: Parquet with each shard's `file`, its counts and the `start` offset of its first token.
  It is written last. Orphaned files from failed tasks are not listed in it and are ignored.
"""

import struct
import zlib
from collections.abc import Iterator
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, monotonically_increasing_id
from tokenizers import Tokenizer

from ordermill.llm import stream_vbyte
from ordermill.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    iter_batch_slices,
    flatten_texts,
)
from ordermill.llm.corpus import apply_text_udf, cache_per_worker, stage
from ordermill.llm.tokenizing import BatchEncoder
from ordermill.sources.files import Folder

MAGIC = b"SVB1"
# Magic number, document count, token count, body size and body CRC-32.
_HEADER_FORMAT = "<4sIQQI"
_HEADER_SIZE = struct.calcsize(_HEADER_FORMAT)
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])

_SHARDS_SCHEMA = "shard int, file string, n_docs long, n_tokens long"
_RANKS_SCHEMA = "rank int, token_id int, occurrences long"
BLOCK_BYTES = 1 << 20


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    eos_id: int,
    shard_tokens: int | None = None,
) -> None:
    """Tokenize each full text, append `eos_id`, and write the token ids to a new folder.

    A null or empty text is stored as just `eos_id`. All rows are kept, including duplicates; rows
    with the same `doc_id` are adjacent, and null ids sort last. Texts are tokenized once, and only
    their token ids are shuffled, into shards of about `shard_tokens` tokens. The default shard size
    is about one of the session's input splits. The folder must be accessible to both Spark and
    PyArrow from every executor.
    """
    spark = docs.sparkSession
    root = Folder(spark, folder).path
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    vocab_size = (
        max(eos_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()) + 1
    )
    id_dtype = np.min_scalar_type(vocab_size).newbyteorder("<")

    tokenized_df = stage(
        _tokenize_documents(docs, tokenizer_json, eos_id, id_dtype), "tokens"
    )
    counts = _count_tokens(tokenized_df, vocab_size, id_dtype)
    rank_to_id = np.argsort(-counts, kind="stable")
    ranks = {
        "rank": np.arange(vocab_size),
        "token_id": rank_to_id,
        "occurrences": counts[rank_to_id],
    }
    spark.createDataFrame(pa.table(ranks), _RANKS_SCHEMA).coalesce(1).write.parquet(
        f"{root}/ranks"
    )

    id_to_rank = np.argsort(rank_to_id).astype(np.uint32)
    split_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    shard_count = (
        int(counts.sum()) // (shard_tokens or split_bytes // id_dtype.itemsize) + 1
    )
    sort_keys = [asc_nulls_last("doc_id"), "tie"]
    shards_df = (
        tokenized_df.repartitionByRange(shard_count, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            lambda batches: _write_shard(batches, root, id_to_rank, id_dtype),
            _SHARDS_SCHEMA,
        )
    )
    # An unpartitioned window is safe here because there is only one row per file.
    start = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    shards_df.withColumn("start", start).write.parquet(f"{root}/index")


def read_token_files(
    spark: SparkSession, folder: str, as_bytes: bool = False
) -> DataFrame:
    """Read each document's `doc_id`, token `ids` and global token offset, `start`.

    The ids are an array or, if `as_bytes` is set, packed unsigned 32-bit little-endian integers. A
    truncated block or a checksum mismatch fails the job.
    """
    root = Folder(spark, folder).path
    ranks = (
        spark.read.schema(_RANKS_SCHEMA)
        .parquet(f"{root}/ranks")
        .toArrow()
        .sort_by("rank")
    )
    rank_to_id = ranks["token_id"].to_numpy()
    index_df = spark.read.parquet(f"{root}/index")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                yield from _read_shard(root, shard, rank_to_id, as_bytes)

    partitioned_df = index_df.repartitionByRange(max(1, index_df.count()), "shard")
    ids_type = "binary" if as_bytes else "array<int>"
    return partitioned_df.mapInArrow(
        read_partition, f"doc_id long, start long, ids {ids_type}"
    )


def _tokenize_documents(
    docs: DataFrame, tokenizer_json: str, eos_id: int, id_dtype: np.dtype
) -> DataFrame:
    get_encoder = cache_per_worker(
        docs.sparkSession, lambda: BatchEncoder(tokenizer_json)
    )

    def encode_with_eos(texts: pa.Array) -> pa.Array:
        ids, offsets = get_encoder().encode(texts)
        ids_with_eos = np.insert(ids.astype(id_dtype), offsets[1:], eos_id)
        return to_binary_array(
            ids_with_eos, (offsets + np.arange(len(offsets))) * id_dtype.itemsize
        )

    return docs.select(
        col("doc_id").cast("long"),
        monotonically_increasing_id().alias("tie"),
        apply_text_udf("text", encode_with_eos, "binary").alias("ids"),
    )


def _count_tokens(
    tokenized_df: DataFrame, vocab_size: int, id_dtype: np.dtype
) -> np.ndarray:
    """Count each token id across the corpus, collecting at most one row per id to the driver."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for block in _iter_blocks(batches):
            counts += np.bincount(
                flatten_texts(block["ids"])[0].view(id_dtype), minlength=vocab_size
            )
        seen_ids = np.flatnonzero(counts)
        yield pa.record_batch({"token_id": seen_ids, "occurrences": counts[seen_ids]})

    partial_counts_df = tokenized_df.select("ids").mapInArrow(
        count_partition, "token_id long, occurrences long"
    )
    aggregated = (
        partial_counts_df.groupBy("token_id")
        .agg(F.sum("occurrences").alias("total"))
        .toArrow()
    )
    totals = np.zeros(vocab_size, np.int64)
    totals[aggregated["token_id"].to_numpy()] = aggregated["total"].to_numpy()
    return totals


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for batch_slice in iter_batch_slices(batch["ids"], BLOCK_BYTES):
            yield batch[batch_slice]


def _write_shard(
    batches: Iterator[pa.RecordBatch],
    root: str,
    id_to_rank: np.ndarray,
    id_dtype: np.dtype,
) -> Iterator[pa.RecordBatch]:
    """Write a partition to a file unique to this task attempt, and yield the file's metadata."""
    shard_id = TaskContext.get().partitionId()
    file_name = f"shards/{shard_id:06d}-{uuid4().hex[:16]}.bin"
    fs, path = _resolve_filesystem(root)
    fs.create_dir(f"{path}/shards")
    n_docs = n_tokens = 0
    with fs.open_output_stream(f"{path}/{file_name}") as file:
        for block in _iter_blocks(batches):
            data, offsets = flatten_texts(block["ids"])
            ranks = id_to_rank[data.view(id_dtype)]
            documents = np.zeros(len(block), _DOCUMENT_DTYPE)
            documents["doc_id"] = block["doc_id"].fill_null(0)
            documents["has_id"] = block["doc_id"].is_valid()
            documents["n_tokens"] = np.diff(offsets) // id_dtype.itemsize
            body = b"".join(
                part.tobytes() for part in (documents, *stream_vbyte.encode(ranks))
            )
            header = (MAGIC, len(block), len(ranks), len(body), zlib.crc32(body))
            file.write(struct.pack(_HEADER_FORMAT, *header) + body)
            n_docs, n_tokens = n_docs + len(block), n_tokens + len(ranks)
    metadata = {
        "shard": np.int32(shard_id),
        "file": file_name,
        "n_docs": n_docs,
        "n_tokens": n_tokens,
    }
    yield pa.RecordBatch.from_pylist([metadata])


def _read_shard(
    root: str, shard: dict, rank_to_id: np.ndarray, as_bytes: bool
) -> Iterator[pa.RecordBatch]:
    fs, path = _resolve_filesystem(root)
    start = shard["start"]
    end = shard["start"] + shard["n_tokens"]
    with fs.open_input_stream(f"{path}/{shard['file']}") as file:
        while start < end:
            header = file.read(_HEADER_SIZE).ljust(_HEADER_SIZE, b"\0")
            magic, n_docs, n_tokens, size, checksum = struct.unpack(
                _HEADER_FORMAT, header
            )
            body = file.read(size) if magic == MAGIC else b""
            if not body or zlib.crc32(body) != checksum:
                raise ValueError(f"{shard['file']} is damaged at token {start}")
            documents = np.frombuffer(body, _DOCUMENT_DTYPE, n_docs)
            encoded = np.frombuffer(body, np.uint8, offset=documents.nbytes)
            control, data = np.split(encoded, [stream_vbyte.control_size(n_tokens)])
            ids = rank_to_id[stream_vbyte.decode(control, data, n_tokens)]
            offsets = lengths_to_offsets(documents["n_tokens"])
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        documents["doc_id"].copy(), mask=~documents["has_id"]
                    ),
                    "start": start + offsets[:-1],
                    "ids": (
                        to_binary_array(ids, 4 * offsets)
                        if as_bytes
                        else to_list_array(ids, offsets)
                    ),
                }
            )
            start += n_tokens


def _resolve_filesystem(root: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Hadoop URI to a PyArrow filesystem and path."""
    if root.startswith("file:"):
        return LocalFileSystem(), root.removeprefix("file:")
    return FileSystem.from_uri(root.replace("s3a://", "s3://", 1))
