"""Mended conversations against a plain search. All turns are made up for the tests."""

from __future__ import annotations

import random

from strata.llm.conversations import cheapest_edits, repair, summarize
from tests.llm import plain

SCHEMA = "conv_id long, turn long, role string, text string, part string"


def test_cheapest_edits_match_a_plain_search():
    rng = random.Random(4)
    for _ in range(1_500):
        size = rng.randrange(9)
        turns, faults = ("".join(rng.choices(letters, k=size)) for letters in ("suuuaaax", "    bdt"))
        assert cheapest_edits(turns, faults) == plain.cheapest_edits(turns, faults)


def _rows(count: int) -> list[tuple]:
    rng = random.Random(9)
    texts = ["Yes.", "No!", "cut off", "", " \n\t", "Why? ", None, "Well...", "é"]
    return [(rng.choice([None, *range(count // 8)]), rng.choice([None, *range(12)]),
             rng.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None]), rng.choice(texts) if
             rng.random() < 0.4 else f"Turn {n}.", "x") for n in range(count)]


def test_conversations_match_a_plain_version_whole_and_in_parts(spark):
    rows = _rows(400)
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    expected = plain.mended_conversations([row[:4] for row in rows])
    for limits in ({}, {"long_turns": 8, "part_turns": 3}):
        mended = repair(table, **limits)
        assert sorted(map(tuple, summarize(table, mended).collect()), key=str) == expected
        assert (mended.filter("parts > 1").count() > 0) == bool(limits)
    assert summarize(table.limit(0), repair(table.limit(0))).count() == 0


def test_a_very_long_conversation_is_mended_in_parts(spark):
    rows = [(1, n, "user" if n % 2 else "assistant", f"Turn {n // 3}.", "x") for n in range(12_000)]
    table = spark.createDataFrame(rows, SCHEMA)
    mended = repair(table)
    assert mended.count() == 12
    assert [tuple(row) for row in summarize(table, mended).collect()] == plain.mended_conversations([row[:4] for row in rows])
