"""Find texts with similar shingle sets by min-max hashing.

Each permutation of the shingle hashes yields two signature values, the smallest and the
largest, so a signature of a given length costs half the hash evaluations of one made of
minima alone. Two sets agree in either value with a probability equal to their Jaccard
similarity. Bands of a few values bring similar texts into common groups.

Equal shingle multisets form one node, so copies cost one node however many there are. In each
group, nodes whose whole signatures agree well are joined to families. A family's texts then meet,
and nodes are linked if their full shingle sets are similar enough. Within a group a search goes
on from every node it reaches until nothing new is near. This finds the connected components
without writing out the pairs. A group too large for a task is cut into chunks, and every two
chunks meet in a task of their own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.components import union_find
from strata.llm.key_filter import may_hold
from strata.llm.words import distinct, mix, small_batches
from strata.session import fresh_work_dir, release_shuffles

Shingler = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
_LINKS = "a long, b long"


@dataclass(frozen=True)
class Similarity:
    """How texts are compared.

    ``shingler`` gives the shingle hashes of a batch of texts. Nodes are linked if
    ``100 * intersection >= percent * union``. Signatures have ``bands`` bands of ``rows`` values.
    ``rows`` is 1, 2, 4 or 8. ``group_nodes`` and ``group_shingles`` bound what one task compares at a time.
    """

    shingler: Shingler
    percent: int = 80
    bands: int = 20
    rows: int = 4
    group_nodes: int = 8_192
    group_shingles: int = 4_000_000

    def agreement(self) -> int:
        """Signature values in which two similar sets agree, less five standard deviations."""
        values, share = self.bands * self.rows, self.percent / 100
        return max(1, int(values * share - 5 * (values * share * (1 - share)) ** 0.5))

    def bits(self) -> int:
        """Bits of each signature value that a band's number holds."""
        return 64 // self.rows

    def band_names(self) -> list[str]:
        return [f"band_{band}" for band in range(self.bands)]

    def marks(self) -> list[Column]:
        """The lowest byte of each signature value, eight in a number, from the bands' columns."""
        low = F.lit(sum(0xFF << row * self.bits() for row in range(self.rows)) - (1 << 64 if self.rows == 8 else 0))
        names, together = self.band_names(), 8 // self.rows
        return [reduce(Column.bitwiseOR, (F.shiftleft(F.col(name).bitwiseAND(low), 8 * place)
                                          for place, name in enumerate(names[at:at + together]))).alias(f"mark_{at}")
                for at in range(0, self.bands, together)]


def signatures(keys: np.ndarray, offsets: np.ndarray, values: int) -> np.ndarray:
    """Minimum and maximum of every set under each permutation: a row of ``values`` per set.
    Every set must have a key."""
    factors = np.random.Generator(np.random.PCG64(11)).integers(
        0, 1 << 63, (values + 1) // 2, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    out = np.empty((len(offsets) - 1, 2 * len(factors)), np.uint64)
    at = 0
    while at < len(offsets) - 1:  # few sets at a time stay in the processor's cache
        stop = max(at + 1, int(np.searchsorted(offsets, offsets[at] + 65_536)) - 1)
        some, places = keys[offsets[at]:offsets[stop]], offsets[at:stop] - offsets[at]
        for i, factor in enumerate(factors):
            permuted = some * factor
            out[at:stop, 2 * i] = np.minimum.reduceat(permuted, places)
            out[at:stop, 2 * i + 1] = np.maximum.reduceat(permuted, places)
        at = stop
    return out[:, :values]


def node_ids(keys: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One id for equal multisets of keys, which must be well scrambled. Every set must have a key."""
    return mix(np.add.reduceat(keys, offsets[:-1]) + np.diff(offsets).astype(np.uint64)) \
        .view(np.int64)


def sketch(items: DataFrame, how: Similarity, text: str = "text") -> DataFrame:
    """Replace the text column by ``n_shingles``, ``node`` and a number for each band, which holds the
    leading bits of its values. A null text, or one without shingles, has null for all but the first.

    Plain numbers let Spark group the rows by hashing; arrays would have it sort them.
    """
    rest = [field for field in items.schema if field.name != text]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text, 1 << 19):  # arrays stay near the processor
            keys, offsets = how.shingler(batch[text])
            counts = np.diff(offsets)
            some = np.flatnonzero(counts)
            places = np.append(offsets[some], offsets[-1])
            values = signatures(keys, places, how.bands * how.rows)
            leading = mix(values) >> np.uint64(64 - how.bits())
            bands = np.zeros((len(some), how.bands), np.uint64)
            for row in range(how.rows):
                bands |= leading[:, row::how.rows] << np.uint64(row * how.bits())
            where = np.full(len(counts), -1)
            where[some] = np.arange(len(some))
            take = pa.array(where, mask=where < 0)
            made = [pa.array(node_ids(keys, places) if len(some) else np.zeros(0, np.int64)),
                    *map(pa.array, np.ascontiguousarray(bands.T).view(np.int64))]
            yield pa.RecordBatch.from_arrays(
                [batch[field.name] for field in rest] + [pa.array(counts, pa.int64())]
                + [column.take(take) for column in made],
                [field.name for field in rest] + ["n_shingles", "node", *how.band_names()])

    kept = "".join(f"`{field.name}` {field.dataType.simpleString()}, " for field in rest)
    made = "".join(f", {name} long" for name in how.band_names())
    return items.mapInArrow(run, f"{kept}n_shingles long, node long{made}")


def _reach(count: int, near: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that join what is connected; ``near(i, others)`` says which others are near ``i``."""
    rest, links = np.arange(1, count), []
    ahead = [0]
    while len(rest):
        if not ahead:
            ahead, rest = [int(rest[0])], rest[1:]
            continue
        here = ahead.pop()
        hit = near(here, rest)
        found = rest[hit].tolist()
        links += [(here, there) for there in found]
        ahead += found
        rest = rest[~hit]
    return links


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """(rows, bounds) of whole groups, from rows sorted by ``group``, ``left``, ``right``."""
    held: list[pa.RecordBatch] = []

    def cut(table: pa.Table) -> np.ndarray:
        new = np.zeros(len(table), bool)
        for name in ("group", "left", "right"):
            column = table[name].to_numpy()
            new[1:] |= column[1:] != column[:-1]
        return np.flatnonzero(new)

    for batch in batches:
        held.append(batch)
        table = pa.Table.from_batches(held)
        bounds = cut(table)
        if len(bounds):
            yield table[:bounds[-1]], np.concatenate([[0], bounds])
            held = table[bounds[-1]:].to_batches()
    if held and sum(map(len, held)):
        table = pa.Table.from_batches(held)
        yield table, np.concatenate([[0], cut(table), [len(table)]])


def _link_batch(pairs: list[np.ndarray]) -> pa.RecordBatch:
    both = np.concatenate(pairs) if pairs else np.zeros((0, 2), np.int64)
    return pa.RecordBatch.from_arrays([pa.array(both[:, 0]), pa.array(both[:, 1])], ["a", "b"])


def _alike(how: Similarity) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Join the nodes of each band group whose signatures agree well."""
    places = 8 * len(range(0, how.bands, 8 // how.rows))
    need = how.agreement() + places - how.bands * how.rows  # places without a value agree

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in _whole_groups(batches):
            nodes = table["node"].to_numpy()
            marks = np.stack([table[name].to_numpy() for name in table.column_names if name.startswith("mark_")], 1) \
                .view(np.uint8)
            sizes = np.diff(bounds)
            first = bounds[:-1][sizes == 2]
            near = (marks[first] == marks[first + 1]).sum(1) >= need
            pairs = [np.stack([nodes[first[near]], nodes[first[near] + 1]], 1)]
            for low, high in zip(bounds[:-1][sizes > 2].tolist(), bounds[1:][sizes > 2].tolist()):
                own, at = marks[low:high], nodes[low:high]
                links = _reach(high - low, lambda i, others: (own[others] == own[i]).sum(1) >= need)
                pairs.append(at[np.array(links, np.int64).reshape(-1, 2)])
            yield _link_batch(pairs)

    return run


def _confirmed(how: Similarity) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Link the nodes of each family whose full shingle sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in _whole_groups(batches):
            nodes = table["node"].to_numpy()
            keys, offsets = distinct(*how.shingler(table["text"]))
            pairs = []
            for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                places = offsets[low:high + 1] - offsets[low]
                if high - low == 2:  # what both sets hold stands twice in a row
                    both = np.sort(keys[offsets[low]:offsets[high]])
                    shared = np.count_nonzero(both[1:] == both[:-1])
                    if 100 * shared >= how.percent * (len(both) - shared):
                        pairs.append(nodes[None, low:high])
                    continue
                known, local = np.unique(keys[offsets[low]:offsets[high]], return_inverse=True)
                sizes, present = np.diff(places), np.zeros(len(known), np.int32)

                def near(i: int, others: np.ndarray) -> np.ndarray:
                    own = local[places[i]:places[i + 1]]
                    present[own] = 1
                    shared = np.add.reduceat(present[local], places[:-1])[others]
                    present[own] = 0
                    return 100 * shared >= how.percent * (sizes[i] + sizes[others] - shared)

                links = _reach(high - low, near)
                pairs.append(nodes[low:high][np.array(links, np.int64).reshape(-1, 2)])
            yield _link_batch(pairs)

    return run


def _meet(members: DataFrame, group: str, weight: F.Column | None, limit: int) -> DataFrame:
    """Deal ``members`` so that any two of a group meet in one task, in sorted order.

    A group of up to ``limit`` (rows, or the sum of ``weight``) stays whole. A larger one is cut
    into chunks, and each row goes to the meetings of its chunk with every other. Groups are named by their
    nodes, so those of equal nodes are one group, whose rows may repeat.
    """
    whole, rows = Window.partitionBy(group), F.count("node")
    sized = members.withColumns({
        "_rows": rows.over(whole), "_size": (rows if weight is None else F.sum(weight)).over(whole),
        "_name": F.bit_xor("node").over(whole)}).filter("_rows > 1")
    chunks = F.ceil(F.col("_size") * 2 / limit)
    met = F.when(F.col("_size") <= limit, F.array(F.lit(0).cast("long"))) \
        .otherwise(F.sequence(F.lit(0).cast("long"), chunks - 1))
    own = F.when(F.col("_size") <= limit, F.lit(0).cast("long")).otherwise(F.pmod(F.xxhash64("node"), chunks))
    return (sized.drop(group).withColumn("group", F.xxhash64("_name", "_rows"))
            .withColumn("_own", own).withColumn("_met", F.explode(met))
            .withColumns({"left": F.least("_own", "_met"), "right": F.greatest("_own", "_met")})
            .drop("_own", "_met", "_rows", "_size", "_name"))


def _sorted_groups(df: DataFrame) -> DataFrame:
    return df.repartition("group", "left", "right").sortWithinPartitions("group", "left", "right")


def _shared_bands(sketches: DataFrame, how: Similarity) -> DataFrame:
    """The nodes that share a band with another, dealt so that they meet: few of all.

    One half of the bands is exchanged after the other. What is shared is stored, so the first
    half's exchange can go before the second one starts.
    """
    spark = sketches.sparkSession
    stored, bands = fresh_work_dir(spark, "shared-bands"), list(enumerate(how.band_names()))
    for half in filter(None, (bands[::2], bands[1::2])):
        nodes = (sketches.filter("node is not null").groupBy("node")
                 .agg(*(F.min(name).alias(name) for _, name in half)))
        banded = nodes.select("node", F.explode(F.array(*(
            F.xxhash64(F.lit(band), name) for band, name in half))).alias("band"))
        _meet(banded, "band", None, how.group_nodes).write.mode("append").parquet(stored)
        shared = spark.read.parquet(stored)
        release_shuffles(spark)
    return shared


def link_similar(items: DataFrame, sketches: DataFrame, how: Similarity) -> DataFrame:
    """(node, root) of every node that is linked, directly or not, with a smaller one.

    ``items`` holds texts under ``key``; ``sketches`` is what ``sketch`` made of them, stored.
    """
    # Rows of a node agree in all but their keys.
    nodes = (sketches.filter("node is not null").groupBy("node")
             .agg(F.min("key").alias("key"), F.min("n_shingles").alias("n_shingles")))
    shared = _shared_bands(sketches, how)
    marks = sketches.filter("node is not null").select("node", *how.marks())  # half as long as the bands
    marks = marks.groupBy("node").agg(*(F.min(name).alias(name) for name in marks.columns[1:]))
    # Similar texts share many bands with the same others; they meet once.
    marked = shared.repartition("node").distinct().join(marks, "node")
    # Nothing refers to the links once they are checkpointed, so Spark can delete their shuffle files.
    families = union_find(_sorted_groups(marked).mapInArrow(_alike(how), _LINKS).distinct())
    members = families.union(families.select("root", "root").distinct())
    keyed = _meet(members.join(nodes, "node"), "root",
                  F.col("n_shingles"), how.group_shingles).checkpoint()
    kept = items.filter(may_hold(keyed.select("key"), "key")).select("key", "text")
    texts = keyed.join(kept, "key").select("group", "left", "right", "node", "text")
    return union_find(_sorted_groups(texts).mapInArrow(_confirmed(how), _LINKS))
