"""Made-up documents with odd rows: nulls, empty and very long texts, repeated rows and ids, and
columns named like those that the operators make."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, n_chars long, block int, node string, n_removed string"


def made_up_text(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(words))


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    base = made_up_text(1, 120)
    near = base.replace(base.split()[60], "changed", 1)
    texts = [(1, base), (2, base), (3, near), (3, near), (3, "other words under the same id"), (4, None), (5, ""),
             (6, "one"), (7, " \n\t "), (8, made_up_text(2, 30_000)), (None, made_up_text(3, 40)), (None, base),
             (9, "Grüße an Zoë — 漢字 \U0001F600"), (10, made_up_text(4, 50) + "\n" + base), (11, "one")]
    return [(doc_id, text, None, 0, 1, "x", "y") for doc_id, text in texts]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA).repartition(4)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
