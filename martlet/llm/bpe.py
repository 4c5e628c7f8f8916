"""BPE encoding and decoding of whole texts with a published byte-level tokenizer.

Long documents are encoded by tree concatenation: segments are encoded in
different tasks, and neighbours are joined pair by pair. A join encodes a
growing window around the seam again until both sides agree, so the ids equal
those of the text encoded in one go.
"""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from martlet.llm.common import map_texts, with_text
from martlet.llm.vocab import ByteBpe, load

# Longer documents are cut into segments of this many characters.
SEGMENT_CHARS = 32_768

IDS = StructField("ids", ArrayType(IntegerType(), False), False)


def encode_documents(docs: DataFrame, tokenizer_file: str, segment_chars: int = SEGMENT_CHARS) -> DataFrame:
    """Add ``ids``, the token ids of each whole ``text``.

    Null and empty texts get an empty list; strings of special tokens inside a
    text become those tokens. Repeated rows are each returned, and other
    columns pass through, except one named ``ids``, which is replaced.
    """
    spec = Path(tokenizer_file).read_text()
    docs = with_text(docs).drop("ids")

    def encode(part: pa.RecordBatch) -> list[pa.Array]:
        texts = part.column(part.schema.get_field_index("text")).to_pylist()
        lists = [load(ByteBpe, spec).encode(t) for t in texts]
        ends = np.cumsum([0, *map(len, lists)], dtype=np.int32)
        return [pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(lists)))]

    long = F.length("text") > segment_chars
    return map_texts(docs.where(~long), [IDS], encode).unionByName(
        _encode_long(docs.where(long), spec, segment_chars, encode))


def _encode_long(docs: DataFrame, spec: str, segment_chars: int, encode) -> DataFrame:
    """Encode the segments of each document in different tasks, then join their ids."""
    key = F.sha2(F.to_json(F.struct(*docs.columns), {"ignoreNullFields": "false"}), 256)
    rows = docs.select(F.struct(*docs.columns).alias("row"), key.alias("key"))
    starts = F.sequence(F.lit(1), F.length("row.text"), F.lit(segment_chars))
    segments = (rows.dropDuplicates(["key"])
                .select("key", F.col("row.text").alias("text"), F.explode(starts).alias("start"))
                .select("key", "start", F.substring("text", F.col("start"), F.lit(segment_chars)).alias("text"))
                .repartition("key", "start"))

    def join(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        parts = [np.asarray(x) for x in group.sort_values("start")["ids"]]
        while len(parts) > 1:
            pairs = [parts[i:i + 2] for i in range(0, len(parts), 2)]
            parts = [load(ByteBpe, spec).join(*p) if len(p) == 2 else p[0] for p in pairs]
        return pd.DataFrame({"key": [key[0]], "ids": [parts[0]]})

    joined = (map_texts(segments, [IDS], encode, rows=20, keep=["key", "start"])
              .groupBy("key").applyInPandas(join, StructType([StructField("key", StringType()), IDS])))
    return rows.join(joined, "key").select("row.*", "ids")


def decode_documents(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``decoded``, the text of each row's ``ids``, special tokens included.

    Null and empty lists give an empty text; bytes that form no character
    become U+FFFD.
    """
    spec = Path(tokenizer_file).read_text()

    def decode(part: pa.RecordBatch) -> list[pa.Array]:
        lists = part.column(part.schema.get_field_index("ids"))
        flat = lists.flatten().to_numpy(zero_copy_only=False)
        ends = np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
        of = load(ByteBpe, spec).to_bytes
        return [pa.array([of(flat[a:b]).decode("utf-8", "replace") for a, b in zip([0, *ends[:-1]], ends)], pa.string())]

    return map_texts(encoded, [StructField("decoded", StringType(), False)], decode)


def encoding_digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Per document: its token count and digests of its ids and of their decoded text."""
    encoded = encode_documents(docs.select("doc_id", "text"), tokenizer_file).select("doc_id", "ids")
    return decode_documents(encoded, tokenizer_file).select(
        "doc_id", F.size("ids").cast(LongType()).alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"))
