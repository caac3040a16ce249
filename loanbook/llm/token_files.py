"""Read and write token ids as flat binary files that a training job can memory-map.

A folder contains shards, range-partitioned by `doc_id`, and a Parquet `manifest` that lists them.
Each shard consists of three headerless little-endian files:

    NAME.tokens    unsigned token ids in the manifest's `dtype`: 16-bit if they fit, else 32-bit
    NAME.offsets   uint64: each document's start offset, followed by the final end offset
    NAME.docs      int64: the `doc_id`s; documents with a null id come last and have no entry

The manifest's `base` is the total token count of all earlier shards. Each task attempt writes to a
unique name, and the manifest is written last and lists only successful attempts. A lost executor
can therefore leave orphan files, but never a corrupt or duplicate shard.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm import corpus
from loanbook.llm.arrays import sizes_to_offsets, to_list_array, slice_by_size
from loanbook.llm.tokenizing import TextEncoder
from loanbook.llm.words import PORTION_BYTES, split_text_batches

# Larger batches benefit more from word deduplication. This size uses about 130 MB of memory.
_ENCODE_BATCH_BYTES = 24 << 20

_SHARD_SCHEMA = (
    "task long, part long, name string, dtype string, n_docs long, n_tokens long"
)

# Consecutive documents as (concatenated token ids, token count per document, non-null `doc_id`s).
_EncodedBatch = tuple[np.ndarray, np.ndarray, np.ndarray]


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str | Path | None = None,
    end_id: int = 0,
    shard_tokens: int = 1 << 28,
) -> None:
    """Tokenize all texts, append `end_id` to each, and write them in ascending `doc_id` order.

    `folder` must be a new path on a shared mount, or a new URI that both Spark and PyArrow can
    open. The tokenizer defaults to `byte_bpe_50k.json` in `TOKENIZER_DIR` and is broadcast to the
    executors. Each shuffle partition writes its own shards, rolling over after the batch that
    reaches `shard_tokens` tokens. Only one row per shard is collected, to compute the prefix sums.

    Null or empty text is encoded as just `end_id`. Duplicate rows are all written. Rows with the
    same id are ordered by text hash, and null ids sort last. Long texts are not truncated, other
    columns are ignored, and an empty corpus produces an empty manifest.
    """
    spark = docs.sparkSession
    folder = _qualify_path(docs.sparkSession, folder)
    tokenizer_path = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    encoder = TextEncoder(tokenizer_path.read_text("utf-8"))
    write_partition = partial(
        _write_shards,
        folder=folder,
        encoder=encoder,
        end_id=end_id,
        shard_tokens=shard_tokens,
    )
    # The last key is only a tiebreaker, so that duplicate rows can be split across partitions.
    sort_keys = [F.asc_nulls_last("doc_id"), "text_hash", "copy"]
    shards = (
        docs.select(corpus.doc_id(), corpus.text_hash(), corpus.text())
        .withColumn("copy", F.spark_partition_id())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(corpus.broadcast(spark, write_partition), _SHARD_SCHEMA)
        .toArrow()
        .sort_by([("task", "ascending"), ("part", "ascending")])
        .drop_columns(["task", "part"])
    )
    base_offsets = pa.array(sizes_to_offsets(shards["n_tokens"].to_numpy())[:-1])
    indexed_shards = shards.add_column(0, "shard", pa.array(np.arange(len(shards))))
    manifest = spark.createDataFrame(indexed_shards.append_column("base", base_offsets))
    manifest.coalesce(1).write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's `doc_id`, `start` (global token offset), `n_tokens` and `ids`."""
    return _read_documents(spark, folder, "ids", "array<long>", _to_id_lists)


def token_file_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Like `read_token_files`, but return `ids_crc32`, the CRC-32 of little-endian uint32 ids."""
    return _read_documents(spark, folder, "ids_crc32", "long", _compute_checksums)


def open_shard(
    folder: str, name: str, dtype: str
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Load a shard's token ids, offsets and `doc_id`s, memory-mapped if the folder is mounted."""
    load_array = _make_shard_loader(folder, name)
    return (
        load_array("tokens", dtype),
        load_array("offsets", "<u8"),
        load_array("docs", "<i8"),
    )


def scan_shard(
    folder: str, name: str, dtype: str
) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array]]:
    """Like `open_shard`, but stream a few MB of whole documents at a time from any file system.

    Offsets remain relative to the start of the shard, and missing `doc_id`s are null.
    """
    load_array = _make_shard_loader(folder, name)
    offsets = load_array("offsets", "<i8")
    non_null_ids = load_array("docs", "<i8")
    null_ids = pa.nulls(len(offsets) - 1 - len(non_null_ids), pa.int64())
    doc_ids = pa.concat_arrays([pa.array(non_null_ids), null_ids])
    for rows in slice_by_size(np.diff(offsets), PORTION_BYTES):
        batch_offsets = offsets[rows.start : rows.stop + 1]
        yield load_array(
            "tokens", dtype, batch_offsets[0], batch_offsets[-1]
        ), batch_offsets, doc_ids[rows]


def _make_shard_loader(folder: str, name: str) -> Callable[..., np.ndarray]:
    """Return a function that loads one of a shard's files, or a slice of it, as an array."""
    fs, root = _file_system(folder)
    open_file = pa.memory_map if isinstance(fs, LocalFileSystem) else fs.open_input_file

    def load_array(
        suffix: str, dtype: str, start: int = 0, stop: int | None = None
    ) -> np.ndarray:
        itemsize = np.dtype(dtype).itemsize
        with open_file(f"{root}/{name}.{suffix}") as file:
            file.seek(start * itemsize)
            end_byte = file.size() if stop is None else stop * itemsize
            return np.frombuffer(file.read_buffer(end_byte - start * itemsize), dtype)

    return load_array


def _write_shards(
    batches: Iterable[pa.RecordBatch],
    folder: str,
    encoder: TextEncoder,
    end_id: int,
    shard_tokens: int,
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    dtype = "<u2" if max(encoder.largest_id, end_id) < 1 << 16 else "<u4"
    encoded_batches = _encode_batches(batches, encoder, end_id, dtype)
    for part, first_batch in enumerate(encoded_batches):
        name = f"{partition_id:06d}-{part:04d}-{uuid.uuid4().hex}"
        n_docs, n_tokens = _fill_shard(
            chain([first_batch], encoded_batches), folder, name, shard_tokens
        )
        entry = dict(
            task=partition_id,
            part=part,
            name=name,
            dtype=dtype,
            n_docs=n_docs,
            n_tokens=n_tokens,
        )
        yield pa.RecordBatch.from_pylist([entry])


def _encode_batches(
    batches: Iterable[pa.RecordBatch], encoder: TextEncoder, end_id: int, dtype: str
) -> Iterator[_EncodedBatch]:
    # Each task has one core, and every tokenizer thread would hold a cache that is never freed.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    for batch in split_text_batches(batches, _ENCODE_BATCH_BYTES):
        row_offset = 0
        for ids, offsets in encoder.encode(batch["text"]):
            sizes = np.diff(offsets) + 1
            doc_ids = (
                batch["doc_id"]
                .slice(row_offset, len(sizes))
                .drop_null()
                .to_numpy()
                .astype("<i8")
            )
            row_offset += len(sizes)
            yield np.insert(ids.astype(dtype), offsets[1:], end_id), sizes, doc_ids


def _fill_shard(
    encoded_batches: Iterator[_EncodedBatch], folder: str, name: str, shard_tokens: int
) -> tuple[int, int]:
    """Write batches until the shard is full or the input ends. Return document and token counts."""
    fs, root = _file_system(folder)
    fs.create_dir(root)
    n_docs = n_tokens = 0
    with ExitStack() as stack:
        tokens_file, offsets_file, docs_file = (
            stack.enter_context(fs.open_output_stream(f"{root}/{name}.{suffix}"))
            for suffix in ("tokens", "offsets", "docs")
        )
        offsets_file.write(np.zeros(1, "<u8"))
        for ids, sizes, doc_ids in encoded_batches:
            tokens_file.write(ids)
            offsets_file.write((n_tokens + np.cumsum(sizes)).astype("<u8"))
            docs_file.write(doc_ids)
            n_docs, n_tokens = n_docs + len(sizes), n_tokens + len(ids)
            if n_tokens >= shard_tokens:
                break
    return n_docs, n_tokens


def _read_documents(
    spark: SparkSession,
    folder: str,
    column: str,
    kind: str,
    convert: Callable[[np.ndarray, np.ndarray], pa.Array],
) -> DataFrame:
    folder = _qualify_path(spark, folder)

    def read_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (entry for batch in batches for entry in batch.to_pylist()):
            for ids, offsets, doc_ids in scan_shard(
                folder, shard["name"], shard["dtype"]
            ):
                sizes = np.diff(offsets)
                yield pa.record_batch(
                    [doc_ids, shard["base"] + offsets[:-1], sizes, convert(ids, sizes)],
                    ["doc_id", "start", "n_tokens", column],
                )

    manifest = spark.read.parquet(f"{folder}/manifest")
    return manifest.repartition(max(manifest.count(), 1)).mapInArrow(
        read_shards, f"doc_id long, start long, n_tokens long, {column} {kind}"
    )


def _to_id_lists(ids: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return to_list_array(ids.astype(np.int64), sizes)


def _compute_checksums(ids: np.ndarray, sizes: np.ndarray) -> pa.Array:
    documents = np.split(ids.astype("<u4"), np.cumsum(sizes)[:-1])
    return pa.array([zlib.crc32(document) for document in documents], pa.int64())


def _qualify_path(spark: SparkSession, folder: str) -> str:
    """Resolve `folder` to a fully qualified URI, since a path without a scheme may not be local."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return (
        path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(path)
        .toString()
    )


def _file_system(folder: str) -> tuple[FileSystem, str]:
    # Hadoop does not escape local URIs, and uses its own `s3a` scheme for S3.
    location = re.sub("^s3a:", "s3:", re.sub("^file:/*", "/", folder))
    return (
        FileSystem.from_uri(location)
        if "://" in location
        else (LocalFileSystem(), location)
    )
