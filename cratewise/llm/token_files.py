"""Read and write token ids as compact binary files, ordered by ``doc_id``.

Ids are remapped to their corpus frequency rank, so the 256 most frequent take one byte, and encoded with Stream VByte.
A directory contains shard files and ``manifest.json``, which lists the shards in order and maps ranks to token ids. A
shard is a sequence of blocks, each with the following little-endian layout:

- a header of three 64-bit integers: the number of documents, control bytes and data bytes;
- an index entry per document: a signed 64-bit id, a 32-bit token count and a byte that is 1 if the id is null;
- the control bytes, then the data bytes.

Each task attempt writes to a unique file name. The manifest is written last and lists only the attempts that Spark
accepted, so a lost executor or cancelled job never leaves partial output that appears complete.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterator
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cratewise.errors import ConfigurationError, IncompleteOutputError
from cratewise.llm.arrays import (
    SLICE_BYTES,
    to_binary_array,
    bytes_of,
    lengths_to_offsets,
    slice_batches,
)
from cratewise.llm.joins import staged
from cratewise.llm.tokenizing import TokenEncoder
from cratewise.llm.vbyte import decode, encode
from cratewise.llm.words import doc_id, sanitize_text
from cratewise.runtime import create_literal_df
from cratewise.sources.files import (
    exists,
    make_dirs,
    to_qualified_uri,
    read_json,
    write_text,
)

MANIFEST_FILE = "manifest.json"
BLOCK_HEADER = np.dtype(
    [("documents", "<i8"), ("control_bytes", "<i8"), ("data_bytes", "<i8")]
)
INDEX_ENTRY = np.dtype([("doc_id", "<i8"), ("tokens", "<u4"), ("unnamed", "?")])
BLOCK_BYTES = SLICE_BYTES // 4
# Each distinct word is tokenized once per batch of this size.
TOKENIZING_BYTES = 48 * SLICE_BYTES


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Hadoop URI to an Arrow filesystem and path."""
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _tokenize_documents(
    documents: DataFrame, tokenizer_json: str, end_id: int, dtype: np.dtype
) -> DataFrame:
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(tokenizer_json)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A task has one core, and each tokenizers thread would retain its own heap for the lifetime of the worker.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = None
        for batch in slice_batches(batches, "text", TOKENIZING_BYTES):
            encoder = encoder or TokenEncoder(tokenizer_broadcast.value)
            for rows, ids, offsets in encoder.encode(batch["text"]):
                terminated_ids = np.insert(ids.astype(dtype), offsets[1:], end_id)
                ids = to_binary_array(terminated_ids, offsets + np.arange(len(offsets)))
                yield pa.record_batch({"doc_id": batch["doc_id"][rows], "ids": ids})

    return documents.select(doc_id(), sanitize_text()).mapInArrow(
        tokenize, "doc_id long, ids binary"
    )


def _rank_ids_by_frequency(
    tokenized_df: DataFrame, vocab_size: int, dtype: np.dtype
) -> np.ndarray:
    """Return the observed token ids by descending frequency, breaking ties by ascending id."""

    def count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in slice_batches(batches, "ids"):
            counts += np.bincount(
                bytes_of(batch["ids"])[0].view(dtype), minlength=vocab_size
            )
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts_df = tokenized_df.select("ids").mapInArrow(
        count_ids, "id long, count long"
    )
    totals = (
        partial_counts_df.groupBy("id").agg(F.sum("count").alias("count")).toArrow()
    )
    return totals.sort_by([("count", "descending"), ("id", "ascending")])[
        "id"
    ].to_numpy()


def _write_shard(
    batches: Iterator[pa.RecordBatch], output_dir: str
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    name = f"shard-{TaskContext.get().partitionId():07d}-{uuid.uuid4().hex}.svb"
    num_documents = 0
    num_tokens = 0
    filesystem, path = _resolve_filesystem(f"{output_dir}/{name}")
    with filesystem.open_output_stream(path) as file:
        for block in slice_batches(chain([first_batch], batches), "data", BLOCK_BYTES):
            index = np.empty(len(block), INDEX_ENTRY)
            index["doc_id"], index["unnamed"] = (
                block["doc_id"].fill_null(0),
                block["doc_id"].is_null(),
            )
            index["tokens"] = block["tokens"]
            control, data = bytes_of(block["control"])[0], bytes_of(block["data"])[0]
            for part in (
                np.array((len(index), len(control), len(data)), BLOCK_HEADER),
                index,
                control,
                data,
            ):
                file.write(part.tobytes())
            num_documents, num_tokens = num_documents + len(index), num_tokens + int(
                index["tokens"].sum()
            )
    yield pa.record_batch(
        {"file": [name], "documents": [num_documents], "tokens": [num_tokens]}
    )


def write_token_files(
    documents: DataFrame, output_dir: str, tokenizer_file: str, end_id: int
) -> None:
    """Tokenize each ``text``, append ``end_id`` and write the ids to a new directory accessible to all executors.

    ``tokenizer_file`` is a ``tokenizers`` JSON file and only needs to be readable on the driver. As in that library,
    a special token appearing literally in a text is encoded as its special id. Null or empty text yields only the end
    id. Null document ids sort last, ties are broken by content hash, and duplicate rows are preserved. Other columns
    are ignored, and empty input produces a manifest with no shards. The shard count is at most the session's number
    of shuffle partitions.
    """
    spark = documents.sparkSession
    if exists(spark, f"{output_dir}/{MANIFEST_FILE}"):
        raise ConfigurationError(f"{output_dir} already holds token files")
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()
    vocab_size = (
        max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()) + 1
    )
    dtype = np.min_scalar_type(vocab_size - 1)

    tokenized_df = staged(_tokenize_documents(documents, tokenizer_json, end_id, dtype))
    ids_by_rank = _rank_ids_by_frequency(tokenized_df, vocab_size, dtype)
    ranks = np.zeros(vocab_size, dtype)
    ranks[ids_by_rank] = np.arange(len(ids_by_rank))

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "ids", BLOCK_BYTES):
            ids, offsets = bytes_of(batch["ids"])
            lengths = np.diff(offsets) // dtype.itemsize
            control, data = encode(ranks.take(ids.view(dtype)), lengths)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "tokens": lengths,
                    "control": control,
                    "data": data,
                }
            )

    make_dirs(spark, output_dir)
    uri = to_qualified_uri(spark, output_dir)
    sort_keys = [F.asc_nulls_last("doc_id"), F.col("content")]
    shards_df = (
        tokenized_df.mapInArrow(
            encode_batches, "doc_id long, tokens long, control binary, data binary"
        )
        .withColumn("content", F.xxhash64("data"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            lambda batches: _write_shard(iter(batches), uri),
            "file string, documents long, tokens long",
        )
    )
    manifest = {
        "shards": shards_df.toArrow().sort_by("file").to_pylist(),
        "ids_by_rank": ids_by_rank.tolist(),
    }
    write_text(spark, f"{output_dir}/{MANIFEST_FILE}", json.dumps(manifest))


def _read_shard(
    uri: str, documents: int, start: int, ids_by_rank: np.ndarray
) -> Iterator[pa.RecordBatch]:
    filesystem, path = _resolve_filesystem(uri)
    with filesystem.open_input_stream(path) as file:

        def read_array(dtype: np.dtype, count: int) -> np.ndarray:
            return np.frombuffer(file.read(dtype.itemsize * count), dtype, count)

        while documents:
            num_entries, *stream_sizes = read_array(BLOCK_HEADER, 1).item()
            index = read_array(INDEX_ENTRY, num_entries)
            control, data = (
                read_array(np.dtype(np.uint8), size) for size in stream_sizes
            )
            lengths = index["tokens"].astype(np.int64)
            offsets = lengths_to_offsets(lengths)
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        index["doc_id"].copy(), mask=index["unnamed"].copy()
                    ),
                    "start": start + offsets[:-1],
                    "n_tokens": lengths,
                    "ids": to_binary_array(
                        ids_by_rank.take(decode(control, data, lengths)), offsets
                    ),
                }
            )
            documents, start = documents - num_entries, start + offsets[-1]


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read one row per document: ``doc_id``, its global token offset ``start``, ``n_tokens`` and ``ids``.

    The ids are little-endian unsigned 32-bit integers. A missing manifest or truncated shard raises an error.
    """
    manifest = read_json(spark, f"{input_dir}/{MANIFEST_FILE}")
    if manifest is None:
        raise IncompleteOutputError(f"{input_dir} holds no finished token files")
    uri = to_qualified_uri(spark, input_dir)
    ids_by_rank = np.array(manifest["ids_by_rank"], "<u4")
    starts = accumulate((shard["tokens"] for shard in manifest["shards"]), initial=0)
    shards = [
        (f"{uri}/{shard['file']}", shard["documents"], start)
        for shard, start in zip(manifest["shards"], starts)
    ]

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                yield from _read_shard(**shard, ids_by_rank=ids_by_rank)

    shards_df = create_literal_df(
        spark, shards, "uri string, documents long, start long"
    )
    partitioned_df = shards_df.repartitionByRange(max(len(shards), 1), "start")
    return partitioned_df.mapInArrow(
        read_shards, "doc_id long, start long, n_tokens long, ids binary"
    )
