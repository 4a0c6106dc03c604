"""A Merkle manifest of a dataset: one root digest, and for every row the proof that it belongs to it.

Each source has a tree over the digests of its rows, and the roots of these trees have a tree of their
own. A node is the SHA-256 of its up to 16 children's digests, written one after another in hexadecimal. While a
parent is hashed, the state before each child is copied and kept. To see what root a changed row
leads to, the state before its place is taken up again with the new digest and the siblings to
its right, from parent to parent; nothing to its left is hashed a second time.

Trees are built in pieces of 4,096 neighbouring nodes, so a task holds one piece whatever the size of a source.
The pieces' top nodes are the leaves of the next stage. Going down again, each piece gets the
siblings on the way from its top node to the root.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.positions import BUCKET, SALT, range_buckets

CHILDREN, LEVELS = 16, 3
PIECE = CHILDREN ** LEVELS
_NODES = "tree string, place long, leaves long, digest string"
_PATHS = "tree string, place long, lefts array<string>, rights array<string>, subroot string, root string"

Step = tuple[Any, bytes, bytes]  # the hash state before a node in its parent, the siblings to its left and right


def digest_fields(values: Iterable[Column]) -> Column:
    """The SHA-256 of some values: each as its size in bytes, a colon and its text; a null as a dash."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
                             for text in texts)), 256)


def _levels(leaves: int) -> int:
    """Levels of parents in a piece of a tree with so many leaves."""
    return next(level for level in range(LEVELS + 1) if level == LEVELS or CHILDREN ** level >= leaves)


class _Parent:
    """A node with the digests of its children and the hash state before each of them."""

    def __init__(self, children: list[bytes]):
        self.text, self.states, state = b"".join(children), [], sha256()
        for child in children:
            self.states.append(state.copy())
            state.update(child)
        self.digest = state.hexdigest().encode()

    def step(self, child: int) -> Step:
        size = len(self.text) // len(self.states)
        return self.states[child], self.text[:child * size], self.text[(child + 1) * size:]


class _Piece:
    """Neighbouring nodes of a tree and their parents, up to the piece's top node."""

    def __init__(self, table: pa.Table):
        self.rows = np.argsort(table["place"].to_numpy())
        self.tree, self.leaves = table["tree"][0].as_py(), table["leaves"][0].as_py()
        self.place = table["place"][int(self.rows[0])].as_py() // PIECE
        self.digests = [digest.encode() for digest in table["digest"].take(pa.array(self.rows)).to_pylist()]
        self.parents: list[list[_Parent]] = []
        nodes = self.digests
        for _ in range(_levels(self.leaves)):
            self.parents.append([_Parent(nodes[at:at + CHILDREN]) for at in range(0, len(nodes), CHILDREN)])
            nodes = [parent.digest for parent in self.parents[-1]]
        self.top = nodes[0].decode()

    def steps(self, node: int) -> Iterator[Step]:
        """The way from a node to the top."""
        for parents in self.parents:
            node, child = divmod(node, CHILDREN)
            yield parents[node].step(child)


def _top(table: pa.Table) -> pa.Table:
    piece = _Piece(table)
    return pa.table({"tree": [piece.tree], "place": [piece.place], "leaves": [-(-piece.leaves // PIECE)],
                     "digest": [piece.top]})


def _paths_below(nodes: pa.Table, above: pa.Table) -> pa.Table:
    """Every node's way to the root: its way to the top of its piece, and the top's own way."""
    piece, up = _Piece(nodes), above.to_pylist()[0]
    ways = [list(piece.steps(node)) for node in range(len(piece.digests))]
    count = len(ways)
    return pa.table({
        "tree": pa.array([piece.tree] * count, pa.string()), "place": nodes["place"].take(pa.array(piece.rows)),
        "lefts": pa.array([[left.decode() for _, left, _ in way] + up["lefts"] for way in ways], pa.list_(pa.string())),
        "rights": pa.array([[right.decode() for *_, right in way] + up["rights"] for way in ways],
                           pa.list_(pa.string())),
        "subroot": pa.array([up["subroot"]] * count, pa.string()), "root": pa.array([up["root"]] * count, pa.string())})


def _fold(digest: bytes, steps: Iterable[Step]) -> str:
    """The root that a node with this digest leads to."""
    for state, _, right in steps:
        resumed = state.copy()
        resumed.update(digest + right)
        digest = resumed.hexdigest().encode()
    return digest.decode()


def _proofs(nodes: pa.Table, above: pa.Table) -> pa.Table:
    """The proof of every leaf of a piece, and the root that its claimed digest leads to."""
    piece, up = _Piece(nodes), above.to_pylist()[0]
    shared = [(sha256(left.encode()), left.encode(), right.encode()) for left, right in zip(up["lefts"], up["rights"])]
    ordered = nodes.take(pa.array(piece.rows))
    proofs, roots = [], []
    for node, claimed in enumerate(ordered["claimed"].to_pylist()):
        steps = [*piece.steps(node), *shared]
        proofs.append(sha256(b"".join(left + right for _, left, right in steps)).hexdigest())
        roots.append(_fold(claimed.encode(), steps))
    same = {name: pa.array([up[name]] * len(roots), pa.string()) for name in ("subroot", "root")}
    return pa.table({"doc_id": ordered["doc_id"], "leaf": ordered["digest"], **same,
                     "proof_sha256": pa.array(proofs, pa.string()), "folded_root": pa.array(roots, pa.string())})


def _placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """Number the rows of each ``tree`` as ``place`` from 0, and add the number of its ``leaves``.

    A tree may hold more rows than one task should sort, so ranges are numbered on their own.
    """
    ranges = range_buckets(rows, [F.col(name).asc_nulls_first() for name in order], ["tree"])
    whole = Window.partitionBy("tree")
    before = whole.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranges.groupBy("tree", BUCKET).agg(F.count(F.lit(1)).alias("_rows"))
              .select("tree", BUCKET, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"),
                      F.sum("_rows").over(whole).alias("leaves")))
    own = Window.partitionBy("tree", BUCKET).orderBy(*(F.col(name).asc_nulls_first() for name in order), SALT)
    return (ranges.withColumn("_own", F.row_number().over(own)).join(starts, ["tree", BUCKET])
            .withColumn("place", F.col("_start") + F.col("_own") - 1).drop(BUCKET, SALT, "_own", "_start"))


def _piece_of(place: str = "place") -> Column:
    return F.floor(F.col(place) / PIECE).alias("piece")


def _stages(leaves: DataFrame) -> list[DataFrame]:
    """The nodes of all trees, stage by stage; the last has one node for each tree."""
    stages = [leaves.select("tree", "place", "leaves", "digest")]
    while (stages[-1].agg(F.max("leaves")).first()[0] or 0) > 1:
        stages.append(stages[-1].groupBy("tree", _piece_of()).applyInArrow(_top, _NODES).checkpoint())
    return stages


def _descend(stages: list[DataFrame], paths: DataFrame) -> DataFrame:
    """The paths of the first of ``stages`` from those of the last."""
    for nodes in reversed(stages[:-1]):
        paths = nodes.groupBy("tree", _piece_of()).cogroup(
            paths.groupBy("tree", F.col("place").alias("piece"))).applyInArrow(_paths_below, _PATHS)
    return paths


def prove(rows: DataFrame) -> DataFrame:
    """Build the manifest of ``rows`` and check a claimed digest of each row against it.

    ``rows`` has ``doc_id``, ``source``, ``leaf`` (the row's digest in hexadecimal) and ``claimed`` (the digest
    of what is said to be the same row). Trees follow ``doc_id``, nulls first; rows with the same id follow
    their digests. Sources are in the order of their bytes; rows without one have a tree of their own, the first.

    Returns ``doc_id``, ``leaf``, ``subroot`` (the root of the source's tree), ``root``, ``proof_sha256`` (of
    all siblings from the row up to the root, left to right), ``folded_root`` (where the claimed
    digest leads) and ``verified``, true if that is the root. An empty table gives no rows.
    """
    # The sign keeps an empty name apart from a missing one, and the order as it is.
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    leaves = _placed(rows.select("doc_id", tree.alias("tree"), F.col("leaf").alias("digest"), "claimed"),
                     ["doc_id", "digest"]).checkpoint()
    sources = _stages(leaves)
    subroots = _placed(sources[-1].filter("place = 0").select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"),
                       ["name"]).checkpoint()
    top = _stages(subroots)
    none = F.array().cast("array<string>")
    roots = top[-1].select("tree", "place", none.alias("lefts"), none.alias("rights"),
                           F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"))
    tops = (_descend(top, roots).drop("tree", "subroot").join(subroots.select("place", "name", "digest"), "place")
            .select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("place"), "lefts", "rights",
                    F.col("digest").alias("subroot"), "root"))
    paths = _descend(sources[1:], tops) if len(sources) > 1 else tops
    kind = rows.schema["doc_id"].dataType.simpleString()
    proved = leaves.groupBy("tree", _piece_of()).cogroup(
        paths.groupBy("tree", F.col("place").alias("piece"))).applyInArrow(
            _proofs, f"doc_id {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string")
    return proved.withColumn("verified", F.col("folded_root") == F.col("root"))
