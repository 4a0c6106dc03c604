"""The Merkle manifest against a plain version."""

from __future__ import annotations

from pyspark.sql import functions as F

from strata.llm.manifest import digest_fields, prove
from tests.llm.plain import digest, merkle_proofs, row_digest


def test_proofs_match_a_plain_tree(spark):
    sizes = {"big": 4_500, "b": 17, "": 16, None: 1, "é": 2, "a": 33}
    rows = [(n, source, digest(str(source), str(n))) for source, size in sizes.items() for n in range(size)]
    rows = [(doc_id, source, leaf, leaf if doc_id % 3 else digest("changed")) for doc_id, source, leaf in rows]
    rows += [(None, "a", digest("no id"), digest("no id")), (5, "a", digest("again"), digest("again"))]
    table = spark.createDataFrame(rows, "doc_id long, source string, leaf string, claimed string").repartition(5)
    found = sorted(map(tuple, prove(table).collect()), key=str)
    assert found == merkle_proofs(rows)
    assert {row[0] for row in found if not row[-1]} == {row[0] for row in rows if row[2] != row[3]}


def test_few_rows_and_none(spark):
    schema = "doc_id long, source string, leaf string, claimed string, place string"
    for rows in ([], [(1, "a", digest("1"), digest("1"), "x")], [(1, "a", digest("1"), digest("2"), "x")] * 2):
        found = sorted(map(tuple, prove(spark.createDataFrame(rows, schema)).collect()), key=str)
        assert found == merkle_proofs([row[:4] for row in rows])


def test_digest_of_odd_rows(odd_docs, odd_rows):
    found = odd_docs.select(digest_fields([F.col(name) for name in ("doc_id", "lang", "n_chars", "text")])).collect()
    assert sorted(row[0] for row in found) == sorted(row_digest((row[0], row[2], row[3], row[1])) for row in odd_rows)
