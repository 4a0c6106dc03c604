"""Find and remove passages of benchmark items in documents with a suffix automaton.

A generalised suffix automaton holds every run of words of the items. A document's words
stream through it, and at each word it knows the longest run ending there that also occurs in an
item. A run is removed if it is as long as the length limit, or if it covers a given share of the
item. Items are read in blocks of bounded size. Each block's automaton takes the documents in a
pass of its own, without a shuffle, so a large set of items needs no more memory than a small one.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from strata.llm.words import ALPHANUMERIC, small_batches, split_words
from strata.sources.landing import table_path


class SuffixAutomaton:
    """All runs of words of a set of items, and the item windows that mark a passage.

    ``max_words`` and ``max_coverage`` set each item's window: that many words, or that share of
    the item if it is shorter.
    """

    def __init__(self, items: list[tuple[str, list[int]]], max_words: int, max_coverage: float):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        windows: list[dict[int, set[str]]] = [{} for _ in self.next]
        self.shortest = max_words
        for name, words in items:
            if not words:
                continue
            size = min(max_words, max(1, ceil(max_coverage * len(words))))
            self.shortest = min(self.shortest, size)
            state = 0
            for at, word in enumerate(words):
                state = self.next[state][word]
                if at + 1 >= size:
                    holder = state
                    while self.length[self.link[holder]] >= size:
                        holder = self.link[holder]
                    windows[holder].setdefault(size, set()).add(name)
        self.windows = [sorted(found.items(), reverse=True) for found in windows]
        # The nearest state with windows, from each state on towards the start.
        self.marked = [0] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            self.marked[state] = state if self.windows[state] else self.marked[self.link[state]]

    def _new(self, length: int, link: int, following: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.next.append(following)
        return len(self.next) - 1

    def _split(self, state: int, word: int) -> int:
        """The state for ``word`` after ``state``, split off if it also stands for longer runs."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._new(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._new(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def passages(self, words: list[int]) -> Iterator[tuple[int, int, set[str]]]:
        """(first word, end, items) of every item window that occurs in ``words``."""
        state = matched = 0
        for at, word in enumerate(words):
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                matched += 1
            holder = self.marked[state]
            while holder:
                for size, names in self.windows[holder]:
                    if size <= matched:
                        yield at + 1 - size, at + 1, names
                holder = self.marked[self.link[holder]]


def _runs(known: np.ndarray, offsets: np.ndarray, shortest: int) -> np.ndarray:
    """(document, start, end) of the runs of ``shortest`` or more known words of one document."""
    edges = np.zeros(len(known) + 1, bool)
    edges[offsets] = True
    edges[0] = edges[-1] = True
    edges[1:-1] |= known[1:] != known[:-1]
    bounds = np.flatnonzero(edges)
    starts, ends = bounds[:-1], bounds[1:]
    good = known[starts] & (ends - starts >= shortest) if len(known) else np.zeros(0, bool)
    return np.stack([np.searchsorted(offsets, starts[good], side="right") - 1,
                     starts[good], ends[good]], 1)


def _pass(docs: DataFrame, block: list[tuple[str, str | None]], max_words: int, max_coverage: float,
          last: bool) -> DataFrame:
    """Match one block of items. Spans (pairs of word numbers) and items gather in the rows, and
    the last pass cuts the spans out of the texts."""
    shared = docs.sparkSession.sparkContext.broadcast(block)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [name for name, _ in shared.value]
        texts = split_words(pa.array([text for _, text in shared.value], pa.string()), ALPHANUMERIC)
        numbers = texts.hashes.tolist()
        bounds = texts.offsets.tolist()
        automaton = SuffixAutomaton([(name, numbers[low:high]) for name, low, high
                                     in zip(names, bounds, bounds[1:])], max_words, max_coverage)
        vocabulary = np.append(np.unique(texts.hashes), np.uint64(0))
        for batch in small_batches(batches):
            words = split_words(batch["text"], ALPHANUMERIC)
            counts = words.counts()
            known = vocabulary[np.searchsorted(vocabulary[:-1], words.hashes)] == words.hashes
            spans, items = batch["_spans"].to_pylist(), batch["_items"].to_pylist()
            for doc, start, end in _runs(known, words.offsets, automaton.shortest).tolist():
                ahead, seen = start - int(words.offsets[doc]), set(items[doc])
                for low, high, found in automaton.passages(words.hashes[start:end].tolist()):
                    if spans[doc] and spans[doc][-2] <= ahead + low <= spans[doc][-1]:
                        spans[doc][-1] = max(spans[doc][-1], ahead + high)
                    else:
                        spans[doc] += [ahead + low, ahead + high]
                    seen |= found
                items[doc] = sorted(seen)
            made = {"_spans": pa.array(spans, pa.list_(pa.int64())),
                    "_items": pa.array(items, pa.list_(pa.string()))}
            if last:
                hits, clean = np.zeros(len(batch), np.int64), {}
                for doc in (doc for doc, found in enumerate(spans) if found):
                    hit = np.zeros(counts[doc], bool)
                    for low, high in zip(spans[doc][::2], spans[doc][1::2]):
                        hit[low:high] = True
                    hits[doc] = hit.sum()
                    clean[doc] = words.without(doc, hit)
                made |= {"_words": pa.array(counts, pa.int64()), "_hits": pa.array(hits)}
                if clean:
                    kept = batch["text"].to_pylist()
                    for doc, text in clean.items():
                        kept[doc] = text
                    made["text"] = pa.array(kept, pa.string())
            columns = dict(zip(batch.schema.names, batch.columns)) | made
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    out = docs.schema
    if last:
        out = StructType([*out.fields, StructField("_words", LongType()), StructField("_hits", LongType())])
    return docs.mapInArrow(run, out)


def remove_passages(docs: DataFrame, items: DataFrame, max_words: int = 10, max_coverage: float = 1.0,
                    block_bytes: int = 1 << 20) -> DataFrame:
    """Cut passages of the items (``item_id``, ``text``) out of the documents' ``text``.

    A passage is a run of ``max_words`` words that an item also holds, or of the share
    ``max_coverage`` of a shorter item. Words are runs of ASCII letters and digits and of
    characters beyond ASCII; case is ignored for A-Z. Adds ``_words`` and ``_hits`` (words in all
    and words cut) and ``_items`` (ids, as text, of the items found) to the columns. Null and empty
    texts have no words and stay as they are; so does every text if there are no items. Items
    without words are never found. Items are handed to the tasks in blocks of ``block_bytes``.
    """
    named = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("name"), "text")
    size = named.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    marked = docs.drop("_words", "_hits").withColumns({"_spans": F.array().cast("array<long>"),
                               "_items": F.array().cast("array<string>")})
    for block in range(blocks):
        own = named.filter(F.pmod(F.xxhash64("name", "text"), F.lit(blocks)) == block).collect()
        marked = _pass(marked, [tuple(row) for row in own], max_words, max_coverage, block == blocks - 1)
    return marked.drop("_spans")


def benchmark_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each document occurs in benchmark items, and in which.

    ``items_sha256`` is the digest of the sorted, comma-joined ids of the items found.
    """
    docs = spark.read.parquet(table_path(source_dir, "documents")).select("doc_id", "text")
    items = spark.read.parquet(table_path(source_dir, "benchmark"))
    return remove_passages(docs, items).select(
        "doc_id", F.col("_words").alias("n_words"), F.col("_hits").alias("n_hit"),
        F.size("_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("_items", ","), 256).alias("items_sha256"),
        (F.col("_hits") > 0).alias("contaminated"))
