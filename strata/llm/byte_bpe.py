"""Encode and decode texts with a byte-level BPE vocabulary.

A text is split into words, and a word never depends on its neighbours. So documents are taken in
blocks, and each distinct word of a block is encoded once, however often it occurs. Merges start from a
word's bytes: each step joins the neighbouring parts whose union has the lowest rank, and the leftmost
of them if several have it. A token's rank is its id. Ids are decoded by Spark's higher-order functions.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.packing import PIECES
from strata.llm.words import small_batches
from strata.sources.landing import table_path

BLOCK_BYTES = 16 << 20
# Searching all parts at each step takes time that grows with the square of a word's length. Longer words are merged
# with a heap.
SHORT_BYTES = 128
_NO_TOKEN = 1 << 62


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks, from lines of a base64 token and a number."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in file if line.strip())}


def merge_short(word: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """The parts of a word after all merges."""
    parts = [word[at:at + 1] for at in range(len(word))]
    made = [ranks.get(left + right, _NO_TOKEN) for left, right in zip(parts, parts[1:])]
    while made and (rank := min(made)) != _NO_TOKEN:
        at = made.index(rank)
        parts[at:at + 2] = [parts[at] + parts[at + 1]]
        del made[at]
        if at:
            made[at - 1] = ranks.get(parts[at - 1] + parts[at], _NO_TOKEN)
        if at < len(made):
            made[at] = ranks.get(parts[at] + parts[at + 1], _NO_TOKEN)
    return parts


def merge_long(word: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """The parts of a word after all merges, in the same order of merges."""
    size = len(word)
    ends, before = list(range(1, size + 1)), list(range(-1, size))  # by the first byte of a part
    waiting: list[tuple[int, int, int]] = []

    def offer(start: int) -> None:
        if start >= 0 and ends[start] < size:
            end = ends[ends[start]]
            rank = ranks.get(word[start:end])
            if rank is not None:
                heapq.heappush(waiting, (rank, start, end))

    for start in range(size):
        offer(start)
    while waiting:
        _, start, end = heapq.heappop(waiting)
        middle = ends[start]
        if not middle or middle == size or ends[middle] != end:
            continue  # one of the two parts has changed since
        ends[start], ends[middle] = end, 0
        if end < size:
            before[end] = start
        offer(start)
        offer(before[start])
    parts, at = [], 0
    while at < size:
        parts.append(word[at:ends[at]])
        at = ends[at]
    return parts


def encode(docs: DataFrame, tokenizer: str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(doc_id, ids): the token ids of each document (``doc_id``, ``text``).

    A null or empty text has no ids. Repeated rows are encoded as often as they occur; other columns
    are left out. ``tokenizer`` is the path of a rank file that every executor can read; it must
    hold all single bytes. No special tokens are recognised or added.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, ranks = regex.compile(PIECES).findall, load_ranks(tokenizer)

        def coded(word: bytes) -> list[int]:
            if word in ranks:
                return [ranks[word]]
            merge = merge_short if len(word) <= SHORT_BYTES else merge_long
            return [ranks[part] for part in merge(word, ranks)]

        for batch in small_batches(batches, limit=block_bytes):
            numbers: defaultdict[str, int] = defaultdict(count().__next__)
            places = []  # each document as numbers of distinct words
            for text in batch["text"].to_pylist():
                words = split(text or "")
                places.append(np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)))
            known = pa.array([coded(word.encode()) for word in numbers], pa.list_(pa.int32()))
            joined = known.take(pa.array(np.concatenate(places)))
            ends = joined.offsets.to_numpy()[np.cumsum([0, *map(len, places)])]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.ListArray.from_arrays(pa.array(ends), joined.values)], ["doc_id", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids array<int>")


def decode(ids: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes that an array of token ids stands for; null if an id is unknown."""
    tokens = [""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token.hex()
    table = F.split(F.lit(",".join(tokens)), ",")
    return F.unhex(F.array_join(F.transform(ids, lambda token: F.get(table, token)), ""))


def encode_and_decode_documents(spark: SparkSession, source_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Encode all documents and decode them again: the number of ids, and the SHA-256 of the ids (as
    decimal numbers with spaces between them) and of the decoded bytes.

    ``tokenizer`` defaults to the byte-level BPE ranks in the folder ``TOKENIZER_DIR`` names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    coded = encode(spark.read.parquet(table_path(source_dir, "documents")), path)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2(decode(F.col("ids"), load_ranks(path)), 256).alias("decoded_sha256"))
