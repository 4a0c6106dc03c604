"""Label the languages of texts, also of those that mix several.

Each word gets a score in every language: the log probability of its letter trigrams. The script
of a word narrows the languages down to those written in it. The most likely sequence
of languages is then found by Viterbi search, in which a change of language costs a fixed penalty. So a
foreign name does not end a span, but a foreign sentence does.

Most texts are in one language. Two neighbouring stretches in other languages share a change, so each
must gain more than half the penalty to pay for it. If no stretch of a text does, the search is skipped
without changing the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.words import small_batches
from strata.sources.landing import table_path

UNKNOWN = "und"
FEATURES = 1 << 16
# First code points of ranges, and the script of the letters from there on.
SCRIPTS = [(0x0, "Latin"), (0x370, "Greek"), (0x400, "Cyrillic"), (0x530, "Armenian"), (0x590, "Hebrew"),
           (0x600, "Arabic"), (0x900, "Devanagari"), (0x980, "Indic"), (0xE00, "Thai"), (0xE80, "other"),
           (0x1100, "Hangul"), (0x1200, "other"), (0x1E00, "Latin"), (0x1F00, "Greek"), (0x2000, "other"),
           (0x3040, "Kana"), (0x3100, "other"), (0x3400, "Han"), (0xA000, "other"), (0xAC00, "Hangul"),
           (0xD7B0, "other"), (0xF900, "Han"), (0xFB00, "other"), (0x20000, "Han")]
_NAMES = sorted({name for _, name in SCRIPTS})
_FIRST = np.array([first for first, _ in SCRIPTS])
_SCRIPT = np.array([_NAMES.index(name) for _, name in SCRIPTS])


@lru_cache(1)
def _letters() -> np.ndarray:
    """The lower-case code point of every letter, and 0 for all other characters."""
    return np.fromiter((ord(chr(point).lower()[0]) if chr(point).isalpha() else 0
                        for point in range(0x110000)), np.uint32, 0x110000)


@dataclass
class LetterWords:
    """Words of a batch as runs of letters: each letter's trigram feature, the place of each
    word's first letter, each word's script, and the first word of each text."""

    features: np.ndarray
    starts: np.ndarray
    scripts: np.ndarray
    offsets: np.ndarray


def letter_words(texts: pa.Array) -> LetterWords:
    lines = [text or "" for text in texts.to_pylist()]
    # A space after each text keeps its last word apart from the next one's first.
    points = np.frombuffer(" ".join([*lines, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = _letters()[points]
    around = np.concatenate([[0], letters, [0]]).astype(np.uint32)
    places = np.flatnonzero(letters)
    before, own, after = around[places], around[places + 1], around[places + 2]
    features = ((before * np.uint32(0x9E3779B1) ^ own * np.uint32(0x85EBCA6B)
                 ^ after * np.uint32(0xC2B2AE35)) * np.uint32(0x27D4EB2F)) >> np.uint32(16)
    starts = np.flatnonzero(before == 0)
    bounds = np.concatenate([[0], np.cumsum(np.fromiter(map(len, lines), np.int64, len(lines)) + 1)])
    return LetterWords(features, starts, _SCRIPT[np.searchsorted(_FIRST, own[starts], side="right") - 1],
                       np.searchsorted(places[starts], bounds))


@dataclass
class LanguageModel:
    """Languages, their trigram log probabilities, and the scripts that each is written in."""

    languages: list[str]
    trigrams: np.ndarray
    written: np.ndarray

    def scores(self, words: LetterWords) -> np.ndarray:
        """The log probability of every word in every language."""
        out = np.stack([np.add.reduceat(own[words.features], words.starts) for own in self.trigrams], 1)
        candidates = self.written[:, words.scripts].T
        return np.where(candidates | ~candidates.any(1, keepdims=True), out, out.min(1, keepdims=True) - 50)


def train(docs: DataFrame) -> LanguageModel:
    """Learn the languages of all labelled documents (``text``, ``lang``), however rare they are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in small_batches(batches):
            for lang in batch["lang"].unique().to_pylist():
                words = letter_words(batch.filter(pc.equal(batch["lang"], lang))["text"])
                own = counts.setdefault(lang, np.zeros(FEATURES + len(_NAMES), np.int64))
                own[:FEATURES] += np.bincount(words.features, minlength=FEATURES)
                own[FEATURES:] += np.bincount(words.scripts, minlength=len(_NAMES))
        for lang, own in counts.items():
            some = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(some), pa.string()), pa.array(some),
                                              pa.array(own[some])], ["lang", "feature", "n"])

    # At most FEATURES rows, and one for each script, per language.
    rows = (docs.filter("lang is not null").select("text", "lang")
            .mapInArrow(run, "lang string, feature long, n long")
            .groupBy("lang", "feature").agg(F.sum("n").alias("n")).toArrow())
    languages = sorted(rows["lang"].unique().to_pylist())
    counts = np.zeros((len(languages), FEATURES + len(_NAMES)))
    at = {lang: number for number, lang in enumerate(languages)}
    counts[[at[lang] for lang in rows["lang"].to_pylist()], rows["feature"].to_numpy()] = rows["n"].to_numpy()
    trigrams, scripts = counts[:, :FEATURES] + 0.5, counts[:, FEATURES:]
    return LanguageModel(languages, np.log(trigrams / trigrams.sum(1, keepdims=True)),
                         scripts >= 0.01 * np.maximum(scripts.sum(1, keepdims=True), 1))


def _gains(scores: np.ndarray, offsets: np.ndarray, best: np.ndarray) -> np.ndarray:
    """The most that a stretch of each text gains in another language than its best one."""
    counts = np.diff(offsets)
    apart = 1e7 * np.repeat(np.arange(len(counts)), counts)  # keeps the running minimum within a text
    own = np.repeat(best, counts)
    most = np.zeros(len(counts))
    for lang in range(scores.shape[1]):
        more = scores[:, lang] - scores[np.arange(len(scores)), own]
        upto = np.cumsum(more)
        upto -= np.repeat(upto[offsets[:-1]] - more[offsets[:-1]], counts) + apart
        gain = upto - np.minimum.accumulate(upto - more)
        most = np.maximum(most, np.maximum.reduceat(gain, offsets[:-1]))
    return most


def viterbi(scores: np.ndarray, offsets: np.ndarray, penalty: float) -> np.ndarray:
    """The language of every word on each text's best path. Every text must have a word."""
    counts = np.diff(offsets)
    best = np.argmax(np.add.reduceat(scores, offsets[:-1]), 1)
    path = np.repeat(best, counts)
    mixed = np.flatnonzero(_gains(scores, offsets, best) > penalty / 2)
    mixed = mixed[np.argsort(-counts[mixed], kind="stable")]
    if not len(mixed):
        return path
    firsts, lengths = offsets[mixed], counts[mixed]
    langs = np.arange(scores.shape[1])
    value, came = scores[firsts].copy(), []
    for step in range(1, int(lengths[0])):
        alive = int(np.searchsorted(-lengths, -step))  # texts with more than ``step`` words
        old = value[:alive]
        top = old.argmax(1)
        change = old[np.arange(alive), top] - penalty
        stays = old >= change[:, None]
        came.append(np.where(stays, langs, top[:, None]).astype(np.int16))
        value[:alive] = np.where(stays, old, change[:, None]) + scores[firsts[:alive] + step]
    now = value.argmax(1)
    for step in range(int(lengths[0]) - 1, -1, -1):
        alive = int(np.searchsorted(-lengths, -step))
        path[firsts[:alive] + step] = now[:alive]
        if step:
            now[:alive] = came[step - 1][np.arange(alive), now[:alive]]
    return path


def identify(docs: DataFrame, model: LanguageModel, penalty: float = 20.0) -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` and ``lang_spans`` to documents with a ``text``.

    ``lang_spans`` lists the spans as (language, words). ``lang_pred`` is the language of most words,
    and ``lang_score`` the share of words in it. A text that is null or has no letter, or any text if
    the model knows no language, is ``und`` with score 0 and no spans.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            words = letter_words(batch["text"])
            counts = np.diff(words.offsets)
            some = np.flatnonzero(counts) if model.languages else np.zeros(0, np.int64)
            names, shares = np.full(len(batch), UNKNOWN, object), np.zeros(len(batch))
            spans: list[list[dict]] = [[] for _ in counts]
            if len(some):
                offsets = np.append(words.offsets[some], words.offsets[-1])
                path = viterbi(model.scores(words), offsets, penalty)
                votes = np.stack([np.add.reduceat((path == lang).astype(np.int64), offsets[:-1])
                                  for lang in range(len(model.languages))], 1)
                names[some] = np.array(model.languages, object)[votes.argmax(1)]
                shares[some] = votes.max(1) / counts[some]
                turns = np.union1d(np.flatnonzero(np.diff(path)) + 1, offsets)
                texts = np.searchsorted(words.offsets, turns[:-1], side="right") - 1
                for text, low, high in zip(texts.tolist(), turns[:-1].tolist(), turns[1:].tolist()):
                    spans[text].append({"lang": model.languages[path[low]], "words": high - low})
            made = [pa.array(names, pa.string()), pa.array(shares),
                    pa.array(spans, pa.list_(pa.struct([("lang", pa.string()), ("words", pa.int64())])))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *made], [*batch.schema.names, *added])

    added = ["lang_pred", "lang_score", "lang_spans"]
    kept = docs.drop(*added)
    schema = kept.limit(0).withColumns({
        "lang_pred": F.lit(None).cast("string"), "lang_score": F.lit(None).cast("double"),
        "lang_spans": F.lit(None).cast("array<struct<lang:string,words:bigint>>")}).schema
    return kept.mapInArrow(run, schema)


def _fold(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string").cast("binary")) % 3


def identify_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of those with a known one.

    The fold of a document is the CRC-32 of its id, as text, modulo 3; fold 1 is held out.
    """
    docs = spark.read.parquet(table_path(source_dir, "documents"))
    held_out = _fold(F.col("doc_id")) == 1
    model = train(docs.filter(~held_out))
    return identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))
