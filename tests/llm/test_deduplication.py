"""Line, document and passage de-duplication and decontamination against brute-force versions."""

from __future__ import annotations

import random
from itertools import combinations

from pyspark.sql import functions as F

from strata.llm.components import union_find
from strata.llm.decontamination import remove_passages
from strata.llm.key_filter import may_hold
from strata.llm.minmax import _meet
from strata.llm.near_duplicates import drop_near_duplicates, near_duplicates, word_similarity
from strata.llm.substring_dedup import remove_repeated_passages


def _words(text):
    return (text or "").encode().split()


def _components(nodes, links):
    root = {node: node for node in nodes}

    def find(node):
        while root[node] != node:
            node = root[node]
        return node

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {node: find(node) for node in nodes}


def test_union_find_on_chains_and_stars(spark):
    rng = random.Random(5)
    links = [(n, n + 1) for n in range(60)] + [(100, n) for n in range(101, 160)]
    links += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(50)]
    expected = _components({n for link in links for n in link}, links)
    found = {row.node: row.root for row in union_find(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {node: root for node, root in expected.items() if node != root}


def _edited(count: int) -> list[tuple[int, str]]:
    """Chains of made-up texts, each with a word changed, or with three, which breaks the chain."""
    rng, out = random.Random(7), []
    for chain in range(8):
        words = [f"w{rng.randrange(500)}" for _ in range(80)]
        for _ in range(count):
            for _ in range(rng.choice([1, 1, 3])):
                words[rng.randrange(80)] = f"e{rng.randrange(10**6)}"
            out.append((len(out), " ".join(words)))
    return out


def test_groups_of_the_same_nodes_meet_once(spark):
    groups = {1: (5, 6), 2: (6, 5), 3: (5, 7), 4: (8,)}
    members = spark.createDataFrame([(band, node) for band, nodes in groups.items() for node in nodes], "band long, node long")
    for limit in (100, 1):
        met = _meet(members, "band", None, limit).distinct().groupBy("group").agg(F.sort_array(F.collect_set("node")).alias("nodes"))
        assert sorted(row.nodes for row in met.collect()) == [[5, 6], [5, 7]]


def test_near_duplicates_match_brute_force_whole_and_in_chunks(spark):
    rows = _edited(9)
    sets = {n: {tuple(_words(text)[i:i + 4]) for i in range(77)} for n, text in rows}
    expected = _components(sets, [(a, b) for a, b in combinations(sets, 2) if 100 * len(sets[a] & sets[b])
                                  >= 80 * len(sets[a] | sets[b])])
    assert 8 < len(set(expected.values())) < len(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for limits in ({}, {"group_nodes": 3, "group_shingles": 300}):
        found = near_duplicates(docs, word_similarity(4, **limits)).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == \
            {n: (len(sets[n]), expected[n]) for n in sets}


def test_near_duplicates_of_odd_rows(odd_docs, no_docs, odd_rows):
    found = near_duplicates(odd_docs, word_similarity(4)).collect()
    assert len(found) == len(odd_rows)
    kept = {r.doc_id for r in found if r.kept and r.doc_id}
    assert kept == {1, 3, 4, 5, 6, 7, 8, 9, 10}  # 11 repeats 6; one text of 3 stands alone
    assert {r.component_id for r in found if r.doc_id in (1, 2)} == {1}
    assert all(r.n_shingles == 0 for r in found if r.doc_id in (4, 5, 7))
    assert near_duplicates(no_docs, word_similarity(4)).count() == 0
    assert drop_near_duplicates(odd_docs).columns and drop_near_duplicates(no_docs).count() == 0


def test_one_row_of_each_group_is_kept(spark):
    a, b, c = (" ".join(f"{letter}{n}" for n in range(30)) for letter in "abc")
    rows = [(1, a), (1, a), (2, a + " end"), (2, b), (None, a), (None, c), (None, c), (None, c + " end"), (3, None),
            (3, None), (4, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = [(r.doc_id, r.text) for r in drop_near_duplicates(docs).collect()]
    assert len(kept) == 6 and {*kept} - {(None, c), (None, c + " end")} == {(1, a), (2, b), (3, None), (4, None), (5, "")}
    found = near_duplicates(docs, word_similarity(5)).collect()
    assert len(found) == len(rows)
    assert sorted(r.component_id or 0 for r in found if r.kept) == [0, 1, 2, 3, 4, 5]


def test_passages_match_brute_force(spark, odd_docs, no_docs, odd_rows):
    rng, shared = random.Random(3), [f"s{n}" for n in range(40)]
    rows = []
    for doc in range(60):
        words = [f"u{rng.randrange(10**6)}" for _ in range(rng.randrange(60))]
        size, start, at = rng.randrange(9, 20), rng.randrange(20), rng.randrange(len(words) + 1)
        rows.append((doc, " ".join(words[:at] + shared[start:start + size] + words[at:])))
    first = {}
    for doc, text in rows:
        words = _words(text)
        for i in range(len(words) - 12):
            first.setdefault(tuple(words[i:i + 13]), doc)
    expected = {}
    for doc, text in rows:
        words = _words(text)
        hit = {i + j for i in range(len(words) - 12) if first[tuple(words[i:i + 13])] < doc for j in range(13)}
        expected[doc] = [word for i, word in enumerate(words) if i not in hit]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for size in (8 << 20, 500):
        found = remove_repeated_passages(docs, block_bytes=size).collect()
        assert {r.doc_id: _words(r.text) for r in found} == expected
    odd = remove_repeated_passages(odd_docs).collect()
    assert len(odd) == len(odd_rows)
    assert {r.doc_id: r.n_removed for r in odd if r.doc_id in (1, 2, 4, 8)} == {1: 0, 2: 120, 4: 0, 8: 0}
    assert remove_repeated_passages(no_docs).count() == 0


def test_benchmark_passages_are_cut_out(spark, odd_docs, no_docs, odd_rows):
    items = [(1, "the quick brown fox jumps over the lazy dog again and again"), (2, "short one here"), (3, None),
             (4, "..."), (2, "short one here")]
    docs = [(1, "Start. The QUICK brown fox, jumps over the lazy dog again! End"), (2, "no Short-one here: yes"),
            (3, "quick brown fox jumps over the lazy dog"), (4, None), (5, "short one")]
    items = spark.createDataFrame(items, "item_id long, text string")
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    for size in (1 << 20, 40):
        found = {r.doc_id: (r.text, r._words, r._hits, r._items) for r in
                 remove_passages(docs, items, block_bytes=size).collect()}
        assert found == {1: ("Start. ! End", 12, 10, ["1"]), 2: ("no : yes", 5, 3, ["2"]),
                         3: ("quick brown fox jumps over the lazy dog", 8, 0, []), 4: (None, 0, 0, []),
                         5: ("short one", 2, 0, [])}
    half = remove_passages(docs, items, max_coverage=0.5).filter("doc_id = 3").first()
    assert half._hits == 8
    assert remove_passages(odd_docs, items.limit(0)).filter("_hits > 0").count() == 0
    assert remove_passages(odd_docs, items).count() == len(odd_rows) and remove_passages(no_docs, items).count() == 0


def test_keys_that_pass_the_filter_hold_all_partners(spark):
    hashed = spark.range(20_000).select("id", F.xxhash64("id").alias("key"))
    passed = hashed.filter(may_hold(hashed.filter("id % 100 = 0").select("key"), "key"))
    assert passed.filter("id % 100 = 0").count() == 200 and passed.count() < 2_000  # about one in 16 of the others
    assert hashed.filter(may_hold(hashed.limit(0).select("key"), "key")).count() == 0
