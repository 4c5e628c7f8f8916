"""Flat token files with 64-bit document offsets, written and read in parallel.

A shard ``<name>.tokens`` holds nothing but the token ids of its documents, as
little-endian unsigned integers of the narrowest width that fits the
vocabulary. Beside it, ``<name>.docs`` holds three rows of 64-bit integers:
document ids, offsets of the documents' first tokens in the shard, and token
counts. Documents ascend by id within a shard and from shard to shard, and a
shard's base, the number of tokens before it, is the prefix sum over shards.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.common import shared_folder, with_text
from martlet.llm.vocab import WordBpe, load

# Stands for a null document id, which sorts first.
NO_ID = np.iinfo(np.int64).min

SHARD = "shard int, name string, width int, documents long, tokens long"


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int) -> DataFrame:
    """Encode whole texts into flat token files; the list of shards with their bases.

    Each document ends with ``end_id``, so a null or empty text has that one
    token. Repeated ids follow one another in order of their text. ``folder``
    is a path or URI that every executor can reach. A file gets a new name on
    each attempt, and only those of finished tasks are listed, so a task that
    runs again does no harm.
    """
    spec = Path(tokenizer_file).read_text()
    FileSystem.from_uri(folder)[0].create_dir(FileSystem.from_uri(folder)[1], recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = load(WordBpe, spec)
        dtype = np.dtype("<u2" if max(words.tokenizer.get_vocab_size() - 1, end_id) < 2**16 else "<u4")
        files, root = FileSystem.from_uri(folder)
        name, ids, counts = uuid.uuid4().hex, [], []
        with files.open_output_stream(f"{root}/{name}.tokens") as out:
            for batch in batches:
                for at in range(0, batch.num_rows, 1000):
                    part = batch.slice(at, 1000)
                    ids.append(part["doc_id"].fill_null(int(NO_ID)).to_numpy())
                    for code in words.encode_all(part["text"].to_pylist()):
                        tokens = np.append(np.frombuffer(code, "<u4"), end_id).astype(dtype)
                        counts.append(len(tokens))
                        out.write(tokens.tobytes())
        if counts:
            sizes = np.array(counts, "<i8")
            with files.open_output_stream(f"{root}/{name}.docs") as out:
                out.write(np.stack([np.concatenate(ids), np.cumsum(sizes) - sizes, sizes]).astype("<i8").tobytes())
            row = [TaskContext.get().partitionId(), name, dtype.itemsize, len(counts), int(sizes.sum())]
            yield pa.RecordBatch.from_arrays(
                [pa.array([v], t) for v, t in zip(row, (pa.int32(), pa.string(), pa.int32(), pa.int64(), pa.int64()))],
                names=["shard", "name", "width", "documents", "tokens"])

    ordered = (with_text(docs).select(F.col("doc_id").cast("long"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    shards = sorted(ordered.mapInArrow(write, SHARD).collect())  # one row for each partition
    bases = accumulate((s["tokens"] for s in shards), initial=0)
    return docs.sparkSession.createDataFrame([(*s, base) for s, base in zip(shards, bases)], f"{SHARD}, base long")


def read_token_files(shards: DataFrame, folder: str) -> DataFrame:
    """Each document of the shards: ``doc_id``, ``start`` over all shards, and its ``ids``.

    Local files are memory-mapped; others are read as a whole shard.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = FileSystem.from_uri(folder)

        def load_file(name: str, dtype: str) -> np.ndarray:
            if isinstance(files, LocalFileSystem):
                return np.memmap(f"{root}/{name}", dtype, "r")
            with files.open_input_file(f"{root}/{name}") as source:
                return np.frombuffer(source.read(), dtype)

        for shard in (row for batch in batches for row in batch.to_pylist()):
            tokens = load_file(f"{shard['name']}.tokens", f"<u{shard['width']}")
            doc_ids, starts, counts = load_file(f"{shard['name']}.docs", "<i8").reshape(3, -1)
            for at in range(0, len(doc_ids), 500):
                part = slice(at, at + 500)
                ends = np.concatenate([[0], np.cumsum(counts[part])]).astype(np.int32)
                flat = np.array(tokens[starts[at]:starts[at] + ends[-1]], np.int32)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.array(doc_ids[part]), mask=np.array(doc_ids[part] == NO_ID)),
                    pa.array(starts[part] + shard["base"]),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))], names=["doc_id", "start", "ids"])

    return shards.repartition(max(shards.count(), 1), "shard").mapInArrow(read, "doc_id long, start long, ids array<int>")


def token_file_digests(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """Write token files to the shared folder and read back each document's start, length and checksum."""
    folder = shared_folder(docs.sparkSession, "token-files")
    stored = read_token_files(write_token_files(docs, folder, tokenizer_file, end_id), folder)

    def checksum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["ids"]
            sums = [zlib.crc32(ids.values.to_numpy().astype("<u4").tobytes()) for ids in lists]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["start"], lists.value_lengths().cast(pa.int64()), pa.array(sums, pa.int64())],
                names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return stored.mapInArrow(checksum, "doc_id long, start long, n_tokens long, ids_crc32 long")
