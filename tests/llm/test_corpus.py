"""Sharding, scoring, packing, language labels, vector search, web archives and the whole pipeline."""

from __future__ import annotations

import math
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from strata.llm.language_id import identify, train, viterbi
from strata.llm.lm_scoring import COUNTS, _totals, score_texts
from strata.llm.packing import pack
from strata.llm.sharding import assign_shard, number_slots
from strata.llm.vector_search import nearest
from strata.llm.web_archive import archive_pages, read_archives, write_archives


def test_shards_follow_weights_and_only_a_new_one_takes_rows(spark, odd_docs, no_docs):
    ids = spark.range(20_000)
    before, after = assign_shard(["id"], [1, 2, 1]), assign_shard(["id"], [1, 2, 1, 1])
    rows = ids.select(before.alias("old"), after.alias("new")).collect()
    assert all(r.new in (r.old, 3) for r in rows)
    assert abs(sum(r.old == 1 for r in rows) / 20_000 - 0.5) < 0.02
    slots = number_slots(ids.withColumn("shard", before), "shard", ["id"], rows_per_bucket=700).collect()
    for shard in range(3):
        own = sorted(r.slot for r in slots if r.shard == shard)
        assert own == list(range(len(own)))
    odd = number_slots(odd_docs.withColumn("shard", assign_shard(["doc_id"], [1])), "shard", ["doc_id"])
    assert sorted(r.slot for r in odd.collect()) == list(range(odd_docs.count()))
    assert number_slots(no_docs.withColumn("shard", F.lit(0)), "shard", ["doc_id"]).count() == 0


def test_scores_match_counts_and_the_model_predicts_better(spark, odd_docs, no_docs, odd_rows):
    texts = [(n, "a b c d " * (n % 5) + f"e{n % 3}") for n in range(100)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    for size in (8 << 20, 300):
        found = score_texts(docs, F.col("doc_id") % 5 != 1, F.col("doc_id") % 5 == 0, size).collect()
        tokens = {n: [*text.split(), None] for n, text in texts}
        counts = Counter(token for n in tokens if n % 5 != 1 for token in tokens[n])
        total, distinct = counts.total(), len(counts)
        for row in found:
            own = tokens[row.doc_id]
            base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (distinct + 1))) for t in own)
            assert (row.n_tokens, row.train_tokens) == (len(own), total)
            assert row.base_score == pytest.approx(base)
        assert sum(r.score for r in found if r.doc_id % 5 == 1) > sum(r.base_score for r in found if r.doc_id % 5 == 1)
    odd = score_texts(odd_docs, F.col("doc_id") > 2, F.col("doc_id") == 3).collect()
    assert len(odd) == len(odd_rows) and all(math.isfinite(r.score) for r in odd)
    assert score_texts(no_docs, F.lit(True), F.lit(False)).count() == 0
    assert score_texts(odd_docs, F.lit(False), F.lit(False)).filter("train_tokens = 0").count() == len(odd_rows)


def test_counts_of_very_frequent_tokens_are_exact():
    keys, facts = np.array([3, 3], np.uint64), np.array([(3_000_000_000, 5), (3_000_000_000, 6)], COUNTS)
    answers, totals = _totals(keys, facts)
    assert answers["all"].tolist() == [6_000_000_000] * 2 and totals == [1, 6_000_000_000, 11]


def test_packing_round_trip(odd_docs, no_docs, odd_rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = sorted(pack(odd_docs, path, length=100).collect(), key=lambda r: (r.sequence_id, r.offset))
    place = 0
    for piece in pieces:
        assert piece.sequence_id * 100 + piece.offset == place and len(piece.ids) == 4 * piece.length
        place += piece.length
    stream = np.frombuffer(b"".join(piece.ids for piece in pieces), "<u4").tolist()
    tokenizer = Tokenizer.from_file(path)
    expected = Counter(tuple(tokenizer.encode(row[1] or "", add_special_tokens=False).ids) for row in odd_rows)
    ends = [-1, *(at for at, token in enumerate(stream) if token == 1)]
    assert Counter(tuple(stream[a + 1:b]) for a, b in zip(ends, ends[1:])) == expected
    assert pack(no_docs, path).count() == 0


def test_packing_takes_very_long_white_space(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    text = "a" + " " * 1_000_000 + "\n" * 60_000 + "b"
    pieces = pack(spark.createDataFrame([(1, text)], "doc_id long, text string"), path).orderBy("start").collect()
    ids = np.frombuffer(b"".join(piece.ids for piece in pieces), "<u4").tolist()
    assert ids == [*Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids, 1]


def test_languages_of_whole_and_mixed_texts(spark, odd_docs, no_docs, small_dir, odd_rows):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text", "lang")
    model = train(docs.filter("doc_id % 3 != 1"))
    found = identify(docs.filter("doc_id % 3 = 1"), model).collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.9
    german, french = (docs.filter(F.col("lang") == lang).filter("length(text) > 400").first().text[:300]
                      for lang in ("de", "fr"))
    mixed = identify(spark.createDataFrame([(f"{german} {french} {german}",)], "text string"), model).first()
    assert [span.lang for span in mixed.lang_spans] == ["de", "fr", "de"] and mixed.lang_pred == "de"
    odd = identify(odd_docs, model).collect()
    assert len(odd) == len(odd_rows) and {r.lang_pred for r in odd if r.doc_id in (4, 5, 7)} == {"und"}
    assert identify(no_docs, model).count() == 0
    assert {r.lang_pred for r in identify(odd_docs, train(odd_docs)).collect()} == {"und"}


def test_rare_languages_are_learned_from_large_tables(spark):
    lang = F.when(F.col("id") < 40, F.concat(F.lit("rare"), "id")).otherwise("common")
    docs = spark.range(60_000).select(F.col("id").alias("doc_id"), F.lit("some words").alias("text"), lang.alias("lang"))
    assert set(train(docs).languages) == {"common", *(f"rare{n}" for n in range(40))}


def test_viterbi_finds_the_best_path():
    rng = np.random.default_rng(0)
    offsets = np.concatenate([[0], np.cumsum(rng.integers(1, 30, 40))])
    scores = rng.normal(size=(offsets[-1], 3))
    path = viterbi(scores, offsets, 1.5)
    for low, high in zip(offsets, offsets[1:]):
        value = scores[low].copy()
        for own in scores[low + 1:high]:
            value = np.maximum(value, value.max() - 1.5) + own
        mine = scores[np.arange(low, high), path[low:high]].sum() - 1.5 * np.count_nonzero(np.diff(path[low:high]))
        assert mine == pytest.approx(value.max())
    # The third language has the best sum, but the first and then the second score 10 more.
    assert viterbi(np.array([[15.0, -40, 0], [-40, 15, 0]]), np.array([0, 2]), 20).tolist() == [0, 1]


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(3_000, 24)) + 2 * rng.normal(size=(12, 24))[rng.integers(0, 12, 3_000)]
    vectors[1_000:1_400] = vectors[1_000]  # many equal vectors
    rows = [(n, vector.tolist()) for n, vector in enumerate(vectors)]
    rows += [(5_000, None), (5_020, [0.0] * 24), (5_040, [float("nan")] * 24), (5_060, [None] * 24), (5_080, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {}
    for row in nearest(table, F.col("vec_id") % 20 == 0, block_rows=1_000, block_queries=60).collect():
        found.setdefault(row.query_id, {})[row.rank] = row.vec_id
    assert set(found) == set(range(0, 3_000, 20))
    hits = 0
    for query, ranks in found.items():
        products = (vectors * vectors[query]).sum(1)
        best = [n for n in np.lexsort((np.arange(3_000), -products)).tolist() if n != query][:20]
        hits += len({*best} & {*ranks.values()})
        if 1_000 <= query < 1_400 and best[0] == 1_000:
            assert ranks[1] == 1_000
    assert hits / (20 * len(found)) >= 0.9
    assert nearest(table.limit(0), F.lit(True)).count() == 0


def test_archives_round_trip_from_any_range(spark, scratch):
    html = "<p>" + "same " * 50
    pages = [(1, "http://a.example/x y", html), (2, None, html), (3, "http://b.example", "short"), (4, "u", "short"),
             (5, "u", None), (6, "u\r\nWARC-Type: none", "é" * 100_000), (7, "u", "\r\n\r\n" * 40), (2, None, html),
             (None, "u", html)]
    pages = spark.createDataFrame(pages, "page_id long, url string, html string")
    files = write_archives(archive_pages(pages).repartition(3), scratch + "/archives")
    for size in (64 << 20, 97):
        found = sorted(read_archives(files, size).collect(), key=lambda r: r.record_id)
        assert [(r.record_id[-1], r.record_type, r.refers_to) for r in found] == [
            ("1", "response", None), ("2", "revisit", "urn:page:1"), ("2", "revisit", "urn:page:1"),
            *((n, "response", None) for n in "34567")]
        assert {r.payload_bytes for r in found if r.record_id[-1] in "12"} == {len(html)}
        assert bytes(found[6].payload).decode() == "é" * 100_000 and bytes(found[7].payload) == b"\r\n\r\n" * 40
    assert read_archives(write_archives(archive_pages(pages.limit(0)), scratch + "/none")).count() == 0
