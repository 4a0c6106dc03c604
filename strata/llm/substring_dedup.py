"""Remove passages that a document with a smaller id already holds, however long they are.

A passage counts from ``window`` words on. Hashing every window of the corpus would exchange a
key per word. Instead, shorter anchors are hashed only where a word's number, modulo a period, lies
in a difference cover. The cover holds two residues for every possible difference, so two
copies of a window, wherever they start, share an anchor at the same place inside. Windows around
anchors that occur once in the corpus are unique and drop out. The others are extended to the
whole window, whose full hash then tells which document holds it first.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.blocks import ASKED, Questions, answer, deal_blocks
from strata.llm.words import Words, split_words, windows
from strata.sources.landing import table_path

PERIOD, COVER = 7, (0, 1, 3)


def _anchors(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, places) of the anchors: the places are numbers of words in the batch."""
    keys, valid = windows(words, window - PERIOD + 1)
    own = np.arange(len(keys)) - np.repeat(words.offsets[:-1], words.counts())
    places = np.flatnonzero(valid & np.isin(own % PERIOD, COVER))
    return keys[places], places


def _owners(table: pa.Table, words: Words) -> np.ndarray:
    """The id of each word's document; rows without an id come after all others."""
    ids = table["doc_id"].cast(pa.int64()).fill_null(np.iinfo(np.int64).max).to_numpy()
    return np.repeat(ids, words.counts())


class _Block:
    """A block's words and questions, made again in each step from the same rows."""

    def __init__(self, table: pa.Table, window: int, buckets: int):
        self.words = split_words(table["text"], lower=False)
        self.window, self.buckets = window, buckets
        self.ids = _owners(table, self.words)
        keys, self.places = _anchors(self.words, window)
        self.anchors = Questions(keys, buckets)

    def often(self) -> np.ndarray:
        """How often each anchor occurs in the block, up to 2."""
        return np.minimum(np.bincount(self.anchors.at, minlength=len(self.anchors.keys)), 2).astype(np.uint8)

    def extend(self, answered: pa.Table) -> None:
        """Find the windows that hold a repeated anchor, and the smallest id in the block for each."""
        repeated = self.anchors.read(answered, np.dtype(np.uint8))
        full, valid = windows(self.words, self.window)
        before = np.zeros(len(full) + PERIOD + 1, np.int32)
        before[self.places + 1] = repeated[self.anchors.at]
        before = np.cumsum(before)
        near = before[PERIOD:PERIOD + len(full)] > before[:len(full)]
        self.starts = np.flatnonzero(valid & near)
        self.asked = Questions(full[self.starts], self.buckets)
        self.first = np.full(len(self.asked.keys), np.iinfo(np.int64).max)
        np.minimum.at(self.first, self.asked.at, self.ids[self.starts])

    def covered(self, answered: pa.Table) -> np.ndarray:
        """The words in windows that a document with a smaller id holds too."""
        elsewhere = self.asked.read(answered, np.dtype(np.uint8)).astype(bool)
        later = elsewhere[self.asked.at] | (self.first[self.asked.at] < self.ids[self.starts])
        turns = np.zeros(len(self.words.hashes) + 1, np.int64)
        turns[self.starts[later]] += 1
        turns[self.starts[later] + self.window] -= 1
        return np.cumsum(turns)[:-1] > 0


def _is_repeated(keys: np.ndarray, often: np.ndarray) -> tuple[np.ndarray, list[int]]:
    _, at = np.unique(keys, return_inverse=True)
    return (np.bincount(at, weights=often)[at] > 1).astype(np.uint8), []


def _is_held_before(keys: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, list[int]]:
    known, at = np.unique(keys, return_inverse=True)
    least = np.full(len(known), np.iinfo(np.int64).max)
    np.minimum.at(least, at, first)
    return (least[at] < first).astype(np.uint8), []


def remove_repeated_passages(docs: DataFrame, window: int = 13, block_bytes: int = 8 << 20) -> DataFrame:
    """Cut every word out of ``text`` that lies in a run of ``window`` words which also starts in a
    document with a smaller ``doc_id``.

    Words stand between spaces, tabs and line ends and are compared as they are. Windows are judged
    on the input, not on what is left. Returns ``doc_id``, ``text``, ``n_words`` and ``n_removed``. Rows
    without an id count as the last; rows with equal ids don't remove each other's words. Null
    and empty texts come back as empty ones.
    """
    if window < PERIOD:
        raise ValueError(f"window must be at least {PERIOD} words")
    dealt, blocks = deal_blocks(docs.select("doc_id", "text"), block_bytes)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def ask_anchors(table: pa.Table) -> pa.Table:
        block = _Block(table, window, blocks)
        return block.anchors.rows(table["block"][0].as_py(), block.often())

    def ask_windows(table: pa.Table, anchors: pa.Table) -> pa.Table:
        block = _Block(table, window, blocks)
        block.extend(anchors.filter(pc.field("step") == 1))
        return block.asked.rows(table["block"][0].as_py(), block.first)

    def cut(table: pa.Table, answered: pa.Table) -> pa.Table:
        block = _Block(table, window, blocks)
        block.extend(answered.filter(pc.field("step") == 1))
        covered = block.covered(answered.filter(pc.field("step") == 2))
        words = block.words
        texts, bounds = [text or "" for text in table["text"].to_pylist()], words.offsets.tolist()
        sums = np.concatenate([[0], np.cumsum(covered)])
        removed = sums[words.offsets[1:]] - sums[words.offsets[:-1]]
        for doc in np.flatnonzero(removed).tolist():
            texts[doc] = words.without(doc, covered[bounds[doc]:bounds[doc + 1]])
        return pa.table({"doc_id": table["doc_id"], "text": pa.array(texts, pa.string()),
                         "n_words": pa.array(words.counts(), pa.int64()),
                         "n_removed": pa.array(removed, pa.int64())})

    by_block = dealt.groupBy("block")
    repeated = answer(by_block.applyInArrow(ask_anchors, ASKED), np.dtype(np.uint8), _is_repeated) \
        .withColumn("step", F.lit(1))
    asked = by_block.cogroup(repeated.groupBy("block")).applyInArrow(ask_windows, ASKED)
    held = answer(asked, np.dtype(np.int64), _is_held_before).withColumn("step", F.lit(2))
    return by_block.cogroup(repeated.union(held).groupBy("block")).applyInArrow(
        cut, f"doc_id {kind}, text string, n_words long, n_removed long")


def deduplicate_document_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of all documents without passages of 13 or more words that an earlier one holds.

    ``kept_sha256`` is the digest of the kept words, joined by single spaces.
    """
    docs = spark.read.parquet(table_path(source_dir, "documents"))
    words = F.trim(F.regexp_replace("text", "[ \\t-\\r]+", " "))
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed",
                                                 F.sha2(words, 256).alias("kept_sha256"))
