"""Score texts with a bigram model smoothed by deleted interpolation.

The probability of a word after another mixes three estimates: the pair's relative frequency, the
word's, and a uniform one. How far a pair's frequency can be trusted depends on how often its
first word occurs, so there is a set of mixture weights for each range of that frequency. The
weights are learned by expectation-maximisation on training documents set aside from the counts.
Then the counts of all training documents are used for scoring.

Counts are looked up a block of documents at a time (see ``blocks``). Expectation-maximisation
needs only how often each combination of estimates occurs, in steps of a twentieth of a decade.
That table is small whatever the size of the corpus, yet holds every token set aside.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.blocks import ASKED, Questions, answer, deal_blocks
from strata.llm.words import mix, split_words
from strata.sources.landing import table_path

# How often a key occurs in the training documents, and in those set aside among them.
COUNTS = np.dtype([("all", np.int64), ("aside", np.int64)])
_END = np.uint64(0x5DEECE66D1234567)
_ONE = np.uint64(1)
# Frequencies of a context from 1 on, by doubling; the last range is open.
_RANGES = 24
_STEPS, _LOWEST = 20, 240  # estimates per decade, and the smallest one kept apart (1e-12)


class _Block:
    """A block's tokens: its documents' words, each document followed by one end token."""

    def __init__(self, table: pa.Table, buckets: int):
        words = split_words(table["text"])
        self.offsets = words.offsets + np.arange(len(words.offsets))
        tokens = np.insert(words.hashes, words.offsets[1:], _END)
        before = np.concatenate([[_END], tokens[:-1]])
        pairs = mix(before * np.uint64(31) + tokens) & ~_ONE
        self.questions = Questions(np.concatenate([tokens | _ONE, pairs]), buckets)

    def counts(self, table: pa.Table) -> np.ndarray:
        """How often each key occurs in the block's training documents."""
        out = np.zeros(len(self.questions.keys), COUNTS)
        for name, column in (("all", "_trains"), ("aside", "_aside")):
            chosen = np.repeat(table[column].to_numpy(), np.diff(self.offsets))
            if chosen.any():
                out[name] = np.bincount(self.questions.at[np.tile(chosen, 2)], minlength=len(out))
        return out

    def frequencies(self, answered: pa.Table, aside: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """How often each token, its context, and both together occur in training; with ``aside``,
        without the documents set aside."""
        known = self.questions.read(answered, COUNTS)
        count = known["all"] - (known["aside"] if aside else 0)
        single, pair = count[self.questions.at].reshape(2, -1)
        # A token's context is the one before it; a block starts after an end, like every document.
        return single, np.concatenate([single[-1:], single[:-1]]), pair


def _totals(keys: np.ndarray, facts: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Each key's counts over all blocks; in all, the different training words, the training tokens,
    and those set aside."""
    known, at = np.unique(keys, return_inverse=True)
    totals = np.zeros(len(known), COUNTS)
    for name in COUNTS.names:
        totals[name] = np.bincount(at, weights=facts[name], minlength=len(known))
    words = totals[known & _ONE > 0]
    return totals[at], [int(np.sum(words["all"] > 0)), int(words["all"].sum()), int(words["aside"].sum())]


def _ranges(context: np.ndarray) -> np.ndarray:
    """The frequency range of each context; 0 if it never occurs."""
    return np.minimum(np.ceil(np.log2(context + 1.0)), _RANGES - 1).astype(np.int64)


def learn_weights(table: np.ndarray, uniform: float, rounds: int = 50) -> np.ndarray:
    """Mixture weights (pair, word, uniform) of each context range, by expectation-maximisation.

    ``table`` has rows (range, pair estimate, word estimate, tokens). Each weight also gets one
    token that no data support, so none falls to zero. A context that never occurs has no pairs.
    """
    ranges, tokens = table[:, 0].astype(np.int64), table[:, 3]
    parts = np.stack([table[:, 1], table[:, 2], np.full(len(table), uniform)], 1)
    allowed = np.ones((_RANGES, 3))
    allowed[0, 0] = 0
    weights = allowed / allowed.sum(1, keepdims=True)
    for _ in range(rounds):
        share = parts * weights[ranges]
        share *= (tokens / share.sum(1))[:, None]
        sums = allowed + np.stack([np.bincount(ranges, share[:, part], _RANGES) for part in range(3)], 1)
        weights = sums / sums.sum(1, keepdims=True)
    return weights


def _step(estimate: np.ndarray) -> np.ndarray:
    """An estimate's place on a logarithmic scale; ``_LOWEST`` stands for zero."""
    with np.errstate(divide="ignore"):
        return np.minimum(np.round(-_STEPS * np.log10(estimate)), _LOWEST).astype(np.int64)


def _estimate(step: np.ndarray) -> np.ndarray:
    return np.where(step < _LOWEST, 10.0 ** (-step / _STEPS), 0)


def score_texts(docs: DataFrame, trains: Column, aside: Column, block_bytes: int = 8 << 20) -> DataFrame:
    """Score every document (``doc_id``, ``text``) by a model of those that ``trains`` selects.

    ``aside`` selects the training documents that the mixture weights are learned on. Tokens are words
    between white space, in lower case for A-Z, and one end per document; a null text is empty. Returns
    ``doc_id``, ``n_tokens``, ``n_known`` (tokens that occur in training), ``train_tokens``, and two
    log10 probabilities of the text: ``base_score`` by word frequencies with 0.5 added to each, and
    ``score`` by the model. Repeated rows are scored, and counted, as often as they occur.
    """
    chosen = F.coalesce(trains, F.lit(False))
    marked = docs.select("doc_id", "text", chosen.alias("_trains"),
                         (chosen & F.coalesce(aside, F.lit(False))).alias("_aside"))
    dealt, blocks = deal_blocks(marked, block_bytes, "_aside")
    kind = docs.schema["doc_id"].dataType.simpleString()

    def ask(table: pa.Table) -> pa.Table:
        block = _Block(table, blocks)
        return block.questions.rows(table["block"][0].as_py(), block.counts(table))

    def tabulate(table: pa.Table, answered: pa.Table) -> pa.Table:
        block = _Block(table, blocks)
        single, context, pair = block.frequencies(answered, aside=True)
        _, tokens, apart = table["corpus"][0].as_py()
        size = _LOWEST + 1
        codes, counts = np.unique(
            (_ranges(context) * size + _step(pair / np.maximum(context, 1))) * size
            + _step(single / max(tokens - apart, 1)), return_counts=True)
        return pa.table({"range": codes // size ** 2, "pair": codes // size % size, "word": codes % size,
                         "tokens": counts})

    def learn(table: pa.Table) -> pa.Table:
        rows = np.stack([table["range"].to_numpy(), _estimate(table["pair"].to_numpy()),
                         _estimate(table["word"].to_numpy()), table["tokens"].to_numpy()], 1)
        weights = learn_weights(rows, 1 / (table["corpus"][0].as_py()[0] + 1))
        return pa.table({"weights": pa.array([weights.ravel().tolist()], pa.list_(pa.float64()))})

    def score(table: pa.Table, answered: pa.Table) -> pa.Table:
        block = _Block(table, blocks)
        single, context, pair = block.frequencies(answered, aside=False)
        distinct, tokens, _ = table["corpus"][0].as_py()
        learned = table["weights"][0].as_py() or learn_weights(np.zeros((0, 4)), 1.0).ravel()
        weights = np.array(learned).reshape(-1, 3)[_ranges(context)]
        model = np.log10(weights[:, 0] * pair / np.maximum(context, 1)
                         + weights[:, 1] * single / max(tokens, 1) + weights[:, 2] / (distinct + 1))
        base = np.log10((single + 0.5) / (tokens + 0.5 * (distinct + 1)))
        starts = block.offsets[:-1]
        return pa.table({"doc_id": table["doc_id"], "n_tokens": np.diff(block.offsets),
                         "n_known": np.add.reduceat((single > 0).astype(np.int64), starts),
                         "train_tokens": np.full(len(table), tokens),
                         "base_score": np.add.reduceat(base, starts),
                         "score": np.add.reduceat(model, starts)})

    answered = answer(dealt.groupBy("block").applyInArrow(ask, ASKED), COUNTS, _totals)
    corpus = answered.select(F.array(*(F.coalesce(F.sum(F.col("totals")[part]), F.lit(0))
                                       for part in range(3))).alias("corpus"))
    own = F.col("block") >= blocks
    table = (dealt.filter(own).withColumn("corpus", corpus.scalar()).groupBy("block")
             .cogroup(answered.filter(own).groupBy("block"))
             .applyInArrow(tabulate, "range long, pair long, word long, tokens long")
             .groupBy("range", "pair", "word").agg(F.sum("tokens").alias("tokens")))
    # At most a row for each combination of range and steps.
    weights = (table.withColumn("corpus", corpus.scalar()).groupBy()
               .applyInArrow(learn, "weights array<double>"))
    return (dealt.withColumns({"corpus": corpus.scalar(), "weights": weights.scalar()}).groupBy("block")
            .cogroup(answered.groupBy("block"))
            .applyInArrow(score, f"doc_id {kind}, n_tokens long, n_known long, train_tokens long, "
                                 "base_score double, score double"))


def score_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score all documents by a model learned from four fifths of them.

    The fold of a document is the CRC-32 of its id, as text, modulo 5. Fold 1 is held out, and
    the mixture weights are learned on fold 0.
    """
    docs = spark.read.parquet(table_path(source_dir, "documents"))
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    scored = score_texts(docs, fold != 1, fold == 0)
    return scored.withColumn("held_out", fold == 1).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
