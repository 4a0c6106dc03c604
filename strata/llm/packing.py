"""Pack tokenised documents into sequences of a fixed length.

All documents are laid end to end and cut every ``length`` tokens, so only the very last sequence
is padded. The first pass tokenises each document once and stores its tokens with their number
within the partition. The partitions' token totals, summed up in order, give each
partition its place in the whole. The second pass cuts the stored documents at the sequence
bounds. A sequence that spans partitions gets its pieces from each of them, and the pieces'
offsets say how they fit together.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm.words import small_batches
from strata.session import fresh_work_dir
from strata.sources.landing import table_path

# How byte-level BPE vocabularies of this family split a text before merging.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_TOKEN_BYTES = 4
# The pattern's matcher gives up on white space much longer than this; such texts take another encoder.
_LONG_SPACE = re.compile(r"\s{50000}")


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in such a vocabulary: printable ones for themselves,
    the others for the code points from 256 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): byte for byte in plain} | {chr(256 + at): byte for at, byte in enumerate(others)}


def load_encoder(path: str) -> tiktoken.Encoding:
    """Read a byte-level BPE vocabulary in JSON whose ids follow the order of its merges."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    vocabulary, letters = spec["model"]["vocab"], _byte_letters()
    merged = [vocabulary["".join(pair.split(" ") if isinstance(pair, str) else pair)]
              for pair in spec["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError(f"the ids in {path} don't follow the order of the merges")
    special = {token["content"]: token["id"] for token in spec["added_tokens"]}
    ranks = {bytes(letters[letter] for letter in token): number for token, number in vocabulary.items()
             if token not in special}
    return tiktoken.Encoding("vocabulary", pat_str=PIECES, mergeable_ranks=ranks, special_tokens=special)


def tokenize(docs: DataFrame, tokenizer: str, end: int) -> DataFrame:
    """(doc_id, ids, part, before): each document's token ids, and the number of tokens before it
    in its partition ``part``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, before = load_encoder(tokenizer), TaskContext.get().partitionId(), 0

        def encode(text: str) -> list[int]:
            if _LONG_SPACE.search(text):
                return Tokenizer.from_file(tokenizer).encode(text, add_special_tokens=False).ids
            return encoder.encode(text, allowed_special="all")

        for batch in small_batches(batches):
            ids = [np.array([*encode(text or ""), end], "<u4").tobytes() for text in batch["text"].to_pylist()]
            ends = before + np.cumsum([len(own) // _TOKEN_BYTES for own in ids])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(ids, pa.binary()), pa.array([part] * len(ids), pa.int32()),
                 pa.array(np.concatenate([[before], ends[:-1]]), pa.int64())],
                ["doc_id", "ids", "part", "before"])
            before = int(ends[-1])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids binary, part int, before long")


def _cut(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Cut documents at the sequence bounds."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            firsts, rows = batch["first"].to_numpy(), []
            for doc, ids in enumerate(batch["ids"]):
                data, place = memoryview(ids.as_buffer()), int(firsts[doc])
                total, start = len(data) // _TOKEN_BYTES, 0
                while start < total:
                    sequence, offset = divmod(place + start, length)
                    size = min(length - offset, total - start)
                    rows.append((doc, start, size, total, sequence, offset,
                                 bytes(data[start * _TOKEN_BYTES:(start + size) * _TOKEN_BYTES])))
                    start += size
            columns = list(zip(*rows)) if rows else [()] * 7
            numbers = [pa.array(column, pa.int64()) for column in columns[:6]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(numbers[0]), *numbers[1:], pa.array(columns[6], pa.binary())],
                ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    return run


def pack(docs: DataFrame, tokenizer: str, length: int = 2048, end: int = 1) -> DataFrame:
    """Pack documents (``doc_id``, ``text``) into sequences of ``length`` tokens.

    Returns the pieces: ``doc_id``, ``start`` (the document's tokens before the piece), ``length``,
    ``doc_tokens`` (all of the document, with the ``end`` token after it), ``sequence_id``, ``offset``
    in the sequence, and ``ids`` (little-endian 32-bit integers). A null or empty text is its end
    token alone. Repeated rows are packed as often as they occur; an empty table gives no pieces.
    ``tokenizer`` is the path of a byte-level BPE vocabulary that every executor can read.
    """
    spark = docs.sparkSession
    stored = fresh_work_dir(spark, "tokens")
    tokenize(docs, tokenizer, end).write.option("compression", "zstd").parquet(stored)
    tokens = spark.read.parquet(stored)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = (tokens.groupBy("part")
              .agg(F.max(F.col("before") + F.octet_length("ids") / _TOKEN_BYTES).cast("long").alias("total"))
              .select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base")))
    # One row of 12 bytes for each partition of the first pass.
    placed = tokens.join(F.broadcast(totals), "part").select(
        "doc_id", (F.col("base") + F.col("before")).alias("first"), "ids")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return placed.mapInArrow(_cut(length), f"doc_id {kind}, start long, length long, doc_tokens long, "
                                           "sequence_id long, offset long, ids binary")


def pack_documents(spark: SparkSession, source_dir: str, tokenizer: str | None = None) -> DataFrame:
    """All documents as pieces of sequences of 2048 tokens, each with the CRC-32 of its token ids.

    ``tokenizer`` defaults to the byte-level BPE vocabulary in the folder ``TOKENIZER_DIR`` names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(table_path(source_dir, "documents"))
    return pack(docs, path).select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                                   "doc_tokens", "sequence_id", "offset")
