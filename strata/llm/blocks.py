"""Look up statistics of the whole corpus for every document, a block of documents at a time.

Documents are dealt into blocks of bounded size. A block asks about each of its distinct keys
(hashes of word runs) once, however often the key occurs, and the questions are dealt into
buckets by key. A bucket sees what all blocks hold of its keys and answers each question. Only packed
arrays move: one row for each block and bucket. A key that a third of all documents share costs
a bucket one entry per block.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASKED = "bucket int, block int, keys binary, facts binary"
ANSWERED = "block int, bucket int, answers binary, totals array<long>"


def pack(values: np.ndarray) -> bytes:
    """Compress an array byte by byte: all first bytes, then all second ones, and so on."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.dtype.itemsize).T
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unpack(data: bytes | pa.Buffer, kind: np.dtype) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def deal_blocks(docs: DataFrame, block_bytes: int, apart: str | None = None) -> tuple[DataFrame, int]:
    """Documents (``doc_id``, ``text`` and other columns) dealt by ``block``, and the block count.

    Rows in which the column ``apart`` is true get blocks of their own, numbered from the count on.
    """
    size = docs.agg(F.sum(F.octet_length("text") + F.lit(16))).first()[0] or 0
    blocks = int(size // block_bytes + 1)
    key = F.xxhash64("doc_id", "text")
    number = F.pmod(key, F.lit(blocks))
    if apart:
        number = F.when(F.col(apart), F.pmod(key, F.lit(blocks // 4 + 1)) + blocks).otherwise(number)
    return docs.withColumn("block", number.cast("int")).repartition("block"), blocks


class Questions:
    """The distinct ``keys`` of a block in order, so that those of a bucket stand together.

    ``at`` says where each key given stands among them.
    """

    def __init__(self, keys: np.ndarray, buckets: int):
        order = np.argsort(keys)
        keys = keys[order]
        fresh = np.ones(len(keys), bool)
        fresh[1:] = keys[1:] != keys[:-1]
        self.at = np.empty(len(keys), np.int64)
        self.at[order] = np.cumsum(fresh) - 1
        self.keys = keys[fresh]
        edges = np.arange(1, buckets, dtype=np.uint64) * np.uint64(((1 << 64) - 1) // buckets)
        self._bounds = np.concatenate([[0], np.searchsorted(self.keys, edges), [len(self.keys)]])

    def rows(self, block: int, facts: np.ndarray) -> pa.Table:
        """The questions as ``ASKED`` rows, with a fact on each key."""
        some = np.flatnonzero(np.diff(self._bounds)).tolist()
        cut = [slice(self._bounds[bucket], self._bounds[bucket + 1]) for bucket in some]
        return pa.table({"bucket": pa.array(some, pa.int32()),
                         "block": pa.array([block] * len(some), pa.int32()),
                         # Keys are in order, so their differences have fewer digits.
                         "keys": pa.array([pack(np.diff(self.keys[own], prepend=np.uint64(0))) for own in cut],
                                          pa.binary()),
                         "facts": pa.array([pack(facts[own]) for own in cut], pa.binary())})

    def read(self, answered: pa.Table, kind: np.dtype) -> np.ndarray:
        """The answers in the order of ``self.keys``."""
        out = np.zeros(len(self.keys), kind)
        for bucket, answers in zip(answered["bucket"].to_pylist(), answered["answers"]):
            out[self._bounds[bucket]:self._bounds[bucket + 1]] = unpack(answers.as_buffer(), kind)
        return out


def answer(asked: DataFrame, fact: np.dtype,
           reply: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, list[int]]]) -> DataFrame:
    """Answer the questions of all blocks, a bucket at a time.

    ``reply(keys, facts)`` gets what all blocks asked about the bucket's keys, and gives an answer
    to each question and totals of the bucket, which go to one of its rows (the others have null).
    """

    def run(table: pa.Table) -> pa.Table:
        keys = [np.cumsum(unpack(own.as_buffer(), np.uint64), dtype=np.uint64) for own in table["keys"]]
        facts = [unpack(own.as_buffer(), fact) for own in table["facts"]]
        answers, totals = reply(np.concatenate(keys), np.concatenate(facts))
        bounds = np.cumsum([0] + [len(own) for own in keys])
        parts = [pack(answers[low:high]) for low, high in zip(bounds, bounds[1:])]
        return pa.table({"block": table["block"], "bucket": table["bucket"],
                         "answers": pa.array(parts, pa.binary()),
                         "totals": pa.array([totals] + [None] * (len(parts) - 1), pa.list_(pa.int64()))})

    return asked.groupBy("bucket").applyInArrow(run, ANSWERED)
