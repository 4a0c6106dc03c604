"""Exact ordered positions and running sums without a single-task window.

``row_number() OVER (PARTITION BY p ORDER BY o)`` runs each partition value in
one task; with few partition values (years) or none (surrogate keys), or one
hot value (a guest account), that task receives a table-sized share of the
data. Here rows are range-partitioned on (p, o) into sorted buckets, each bucket
numbers its rows as it is written, and a small table of per-bucket counts gives every
bucket its offset. The result is exact and independent of how the input was
partitioned; the work is spread over all buckets whatever the skew, and whole rows are exchanged once.

The bucketed rows are stored once: range bounds come from sampling, so
freezing them keeps every later step consistent, and storing them cuts the
lineage so a lost executor does not replay the whole upstream plan.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import pairwise
from operator import and_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructType

from strata.session import stored

BUCKET = "_bucket"
SALT = "_salt"


def _null_safe_join(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Left join on ``cols``, null equal to null, that keeps the left side's columns."""
    right = right.withColumnsRenamed({c: f"_right_{c}" for c in cols})
    same = [F.col(c).eqNullSafe(F.col(f"_right_{c}")) for c in cols]
    return left.join(right, reduce(and_, same), "left").drop(*(f"_right_{c}" for c in cols))


def _ranged(df: DataFrame, order: Sequence[Column], partition: Sequence[str], buckets: int | None,
            sort: bool = True) -> DataFrame:
    keys = [*(F.col(p).asc_nulls_first() for p in partition), *order, F.col(SALT)]
    dealt = df.withColumn(SALT, F.rand(17)).repartitionByRange(*([buckets] if buckets else []), *keys)
    return (dealt.sortWithinPartitions(*keys) if sort else dealt).withColumn(BUCKET, F.spark_partition_id())


def range_buckets(df: DataFrame, order: Sequence[Column], partition: Sequence[str] = (),
                  buckets: int | None = None) -> DataFrame:
    """Rows range-partitioned on (partition, order) with their bucket number, stored.

    Adds ``_bucket`` (ordered: every row of bucket i precedes every row of
    bucket i + 1 within a partition value) and ``_salt``, a random last sort
    key that lets a run of rows tied on the whole order split across buckets.
    Unless ``buckets`` is given, adaptive execution sizes the buckets by their bytes.
    """
    return stored(_ranged(df, order, partition, buckets, sort=False), "buckets")


# Counted within a bucket and partition value: the row's position, its value's dense rank and rank, the running sum.
PLACE, DENSE_PLACE, TIE_PLACE, RUNNING = "_place", "_dense_place", "_tie_place", "_running"


def _differs(column: pa.Array, before: pa.Array | None) -> np.ndarray:
    """Whether each value differs from the one before it. Null equals null, and NaN equals NaN."""
    former = pa.concat_arrays([column[:1] if before is None else before, column[:-1]])
    same = pc.or_(pc.fill_null(pc.equal(column, former), False), pc.and_(column.is_null(), former.is_null()))
    if pa.types.is_floating(column.type):
        same = pc.or_(same, pc.fill_null(pc.and_(pc.is_nan(column), pc.is_nan(former)), False))
    found = ~same.to_numpy(zero_copy_only=False)
    found[:1] |= before is None
    return found


def numbered_buckets(df: DataFrame, order: Sequence[Column], partition: Sequence[str], value: str | None = None,
                     ties: str | None = None, buckets: int | None = None) -> DataFrame:
    """Rows with their bucket and their place in its share of the partition value, stored.

    Adds ``_place``, counted from 1; with ``value``, a number, its ``_running`` sum (null counts as 0); with
    ``ties``, the first of ``order``, the ``_dense_place`` and ``_tie_place`` that rows equal in it share.
    """
    names = [PLACE] + [DENSE_PLACE, TIE_PLACE] * bool(ties)
    ranged = _ranged(df, order, partition, buckets).drop(SALT)
    schema = StructType(list(ranged.schema))
    for name in names:
        schema = schema.add(name, LongType())
    if value:
        whole = df.schema[value].dataType.typeName() in ("byte", "short", "integer", "long")
        schema = schema.add(RUNNING, LongType() if whole else DoubleType())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, rows, dense, tie, total = {}, 0, 0, 0, 0
        for batch in batches:
            if not len(batch):
                continue
            at = np.arange(len(batch))
            starts = np.zeros(len(batch), bool)
            starts[0] = not last
            for name in partition:
                starts |= _differs(batch[name], last.get(name))
            own = np.maximum.accumulate(np.where(starts, at, -1))  # -1: begun in an earlier batch
            place = np.where(own < 0, at + rows, at - own) + 1
            made = [place]
            if ties:
                first = starts | _differs(batch[ties], last.get(ties))
                group, seen = np.maximum.accumulate(np.where(first, at, -1)), np.cumsum(first)
                made += [np.where(own < 0, seen + dense, seen - seen[own] + 1), np.where(group < 0, tie, place[group])]
                dense, tie = made[1][-1], made[2][-1]
            if value:
                sums = pc.fill_null(batch[value].cast(pa.int64() if whole else pa.float64()), 0).to_numpy().copy()
                sums[0] += 0 if starts[0] else total
                edges = [0, *np.flatnonzero(starts[1:]) + 1, len(batch)]
                for low, high in pairwise(edges):  # one after another, as a window adds them
                    sums[low:high] = np.cumsum(sums[low:high])
                made.append(sums)
                total = made[-1][-1]
            rows, last = place[-1], {name: batch[name][-1:] for name in batch.schema.names}
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, made)], schema.names)

    return stored(ranged.mapInArrow(run, schema), "buckets")


def ordered_positions(df: DataFrame, order: Sequence[Column], partition: Sequence[str] = (),
                      position_col: str = "position", value: str | None = None,
                      running_col: str | None = None, buckets: int | None = None) -> DataFrame:
    """Add the 1-based position of each row within ``partition`` in ``order``.

    ``order`` holds sort expressions (e.g. ``F.col("amount").desc_nulls_last()``)
    and should break all ties a caller cares about; rows still tied are
    interchangeable and numbered arbitrarily. With ``value`` the running sum of
    that column up to and including the row is added as ``running_col``
    (NULL values count as 0; the sum is 0 when all are NULL).
    """
    partition = list(partition)
    numbered = numbered_buckets(df, order, partition, value, buckets=buckets)
    sums = [F.max_by(RUNNING, PLACE).alias("_v")] if value else []
    stats = numbered.groupBy(BUCKET, *partition).agg(F.max(PLACE).alias("_n"), *sums)
    offsets = stats.select(BUCKET, *partition, F.sum("_n").over(_before(partition)).alias("_off_n"),
                           *([F.sum("_v").over(_before(partition)).alias("_off_v")] if value else []))
    # Only a bucket's first partition value can go on from an earlier bucket.
    joined = _null_safe_join(numbered, offsets.filter("_off_n is not null").hint("broadcast"), [BUCKET, *partition])
    out = joined.withColumn(position_col, (F.coalesce("_off_n", F.lit(0)) + F.col(PLACE)).cast("long"))
    if value:
        out = out.withColumn(running_col or f"running_{value}", F.coalesce("_off_v", F.lit(0)) + F.col(RUNNING))
    return out.drop(BUCKET, PLACE, RUNNING, "_off_n", "_off_v")


def _before(partition: Sequence[str]) -> Window:
    """All earlier buckets of a partition value."""
    return Window.partitionBy(*partition).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)


def running_totals(df: DataFrame, order: Sequence[Column], partition: Sequence[str], values: Sequence[str],
                   buckets: int | None = None) -> DataFrame:
    """Replace each of ``values`` by its sum over all rows of the partition up to and including this one.

    Nulls count as 0. Sums of decimals are exact, so the difference of two totals is too.
    """
    partition = list(partition)
    ranged = range_buckets(df, order, partition, buckets)
    own = Window.partitionBy(BUCKET, *partition).orderBy(*order, F.col(SALT)).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    held = ranged.groupBy(BUCKET, *partition).agg(*(F.sum(name).alias(name) for name in values))
    earlier = held.select(BUCKET, *partition, *(
        F.coalesce(F.sum(name).over(_before(partition)), F.lit(0)).alias(f"_{name}") for name in values))
    local = ranged.withColumns({name: F.coalesce(F.sum(name).over(own), F.lit(0)) for name in values})
    joined = _null_safe_join(local, earlier, [BUCKET, *partition])
    return joined.withColumns({name: F.col(name) + F.col(f"_{name}") for name in values}).select(*df.columns)


def carry_forward(df: DataFrame, time: str, partition: Sequence[str], value: str, buckets: int | None = None) -> DataFrame:
    """Replace a missing ``value`` by the one of the latest row of the partition with ``time`` not after this row's.

    A value that can itself be null is given as a struct. Only one value for each bucket and
    partition value moves between buckets, so a partition of any size is spread over many tasks.
    """
    partition = list(partition)
    # Rows with a value come before others of the same time.
    order = [F.col(time).asc_nulls_first(), F.col(value).isNull()]
    ranged = range_buckets(df, order, partition, buckets)
    own = Window.partitionBy(BUCKET, *partition).orderBy(*order, F.col(SALT)).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    held = ranged.groupBy(BUCKET, *partition).agg(
        F.max_by(value, F.when(F.col(value).isNotNull(), F.col(time))).alias("_last"))
    earlier = held.select(BUCKET, *partition, F.last("_last", ignorenulls=True).over(_before(partition)).alias("_earlier"))
    local = ranged.withColumn("_own", F.last(value, ignorenulls=True).over(own))
    return (_null_safe_join(local, earlier, [BUCKET, *partition])
            .withColumn(value, F.coalesce("_own", "_earlier")).select(*df.columns))
