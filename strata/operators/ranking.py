"""Rankings within a group: dense rank, rank with gaps and unique position.

The silver order job ranks orders within each year by amount. A window
partitioned by year would sort each year's rows in one task, and there are
only a handful of years, so at scale a few tasks would each hold a quarter of
the table. Instead rows are range-bucketed on (year, amount, tie-break) and
ranked inside their bucket as it is written; a small table of per-bucket
statistics (rows, distinct amounts, first and last amount, size of the last
tie group) then gives every bucket its offsets, including the tie groups that
straddle a bucket boundary. The result equals the three window functions
exactly and the work is spread over all buckets whatever the skew.

Top-k questions should not use this: a ``rank() <= k`` filter over a window
lets Spark keep only k rows per group before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.positions import BUCKET, DENSE_PLACE, PLACE, TIE_PLACE, numbered_buckets

DENSE, RANK, ROW = "dense_rank", "rank", "row_number"
DEFAULT_NAMES = {DENSE: "flag", RANK: "rank_flag", ROW: "row_num"}


def _bucket_offsets(stats: DataFrame, partition: list[str]) -> DataFrame:
    """Per (bucket, partition value): rows before it, distinct values before it, whether its
    first tie group continues from the previous bucket, and where that group starts."""
    wb = Window.partitionBy(*partition).orderBy(BUCKET)
    before = wb.rowsBetween(Window.unboundedPreceding, -1)
    s = (stats.withColumn("_off_n", F.coalesce(F.sum("_n").over(before), F.lit(0)))
         .withColumn("_cont", F.lag(BUCKET).over(wb).isNotNull()
                     & F.col("_fa").eqNullSafe(F.lag("_la").over(wb)))
         .withColumn("_off_d", F.coalesce(F.sum("_d").over(before), F.lit(0))
                     - F.coalesce(F.sum(F.col("_cont").cast("long")).over(before), F.lit(0))))
    # Rows of the continued group in earlier buckets: only the tails of a chain of buckets.
    tails = s.select(*[F.col(p).alias(f"_t_{p}") for p in partition],
                     F.col(BUCKET).alias("_t_b"), F.col("_la").alias("_t_la"),
                     (F.col("_n") - F.col("_maxrank") + 1).alias("_t_cnt"))
    cond = (F.col("_t_b") < F.col(BUCKET)) & F.col("_t_la").eqNullSafe(F.col("_fa"))
    for p in partition:
        cond = cond & F.col(f"_t_{p}").eqNullSafe(F.col(p))
    carried = (s.join(tails, cond, "left")
               .groupBy(BUCKET, *partition)
               .agg(F.coalesce(F.sum("_t_cnt"), F.lit(0)).alias("_carried")))
    on = F.col(f"s.{BUCKET}") == F.col(f"c.{BUCKET}")
    for p in partition:
        on = on & F.col(f"s.{p}").eqNullSafe(F.col(f"c.{p}"))
    return s.alias("s").join(carried.alias("c"), on).select("s.*", "c._carried")


def add_rankings(df: DataFrame, partition: Sequence[str], value: str, descending: bool = True,
                 tie_break: Sequence[Column] = (), kinds: Sequence[str] = (DENSE, RANK, ROW),
                 names: dict[str, str] | None = None, buckets: int | None = None) -> DataFrame:
    """Add the requested rankings of ``value`` within ``partition`` (NULL values last).

    ``tie_break`` orders rows of equal value for the unique position only.
    Returned ranking columns are 32-bit integers starting at 1.
    """
    names = {**DEFAULT_NAMES, **(names or {})}
    partition = list(partition)
    val = F.col(value)
    val_order = val.desc_nulls_last() if descending else val.asc_nulls_last()
    local = numbered_buckets(df, [val_order, *tie_break], partition, ties=value, buckets=buckets)
    stats = local.groupBy(BUCKET, *partition).agg(
        F.max(PLACE).alias("_n"), F.max(DENSE_PLACE).alias("_d"), F.max(TIE_PLACE).alias("_maxrank"),
        F.min_by(value, PLACE).alias("_fa"), F.max_by(value, PLACE).alias("_la"))
    # Only a bucket's first partition value can go on from an earlier bucket.
    offsets = F.broadcast(_bucket_offsets(stats, partition).filter("_off_n > 0").select(
        F.col(BUCKET).alias("_o_b"), *[F.col(p).alias(f"_o_{p}") for p in partition],
        "_off_n", "_off_d", "_cont", "_carried", "_fa"))
    cond = F.col(BUCKET) == F.col("_o_b")
    for p in partition:
        cond = cond & F.col(p).eqNullSafe(F.col(f"_o_{p}"))
    joined = local.join(offsets, cond, "left").withColumns({
        "_cont": F.coalesce("_cont", F.lit(False)), "_off_n": F.coalesce("_off_n", F.lit(0)),
        "_off_d": F.coalesce("_off_d", F.lit(0))})
    continued = F.col("_cont") & val.eqNullSafe(F.col("_fa"))
    cols = [F.col(c) for c in df.columns]
    if DENSE in kinds:
        dense = F.col("_off_d") + F.col(DENSE_PLACE) - F.col("_cont").cast("long")
        cols.append(dense.cast("int").alias(names[DENSE]))
    if RANK in kinds:
        rank = F.when(continued, F.col("_off_n") + 1 - F.col("_carried")) \
            .otherwise(F.col("_off_n") + F.col(TIE_PLACE))
        cols.append(rank.cast("int").alias(names[RANK]))
    if ROW in kinds:
        cols.append((F.col("_off_n") + F.col(PLACE)).cast("int").alias(names[ROW]))
    return joined.select(*cols)


def window_rankings(df: DataFrame, partition: Sequence[str], value: str, descending: bool = True,
                    tie_break: Sequence[Column] = (), kinds: Sequence[str] = (DENSE, RANK, ROW),
                    names: dict[str, str] | None = None) -> DataFrame:
    """The same rankings as one window per partition value.

    Suited to many small groups; all three share one shuffle and sort. Used
    as the brute-force check of :func:`add_rankings`.
    """
    names = {**DEFAULT_NAMES, **(names or {})}
    val_order = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()
    w = Window.partitionBy(*partition).orderBy(val_order)
    wt = Window.partitionBy(*partition).orderBy(val_order, *tie_break)
    exprs = {}
    if DENSE in kinds:
        exprs[names[DENSE]] = F.dense_rank().over(w)
    if RANK in kinds:
        exprs[names[RANK]] = F.rank().over(w)
    if ROW in kinds:
        exprs[names[ROW]] = F.row_number().over(wt)
    return df.withColumns(exprs)


def top_k_with_ties(df: DataFrame, partition: Sequence[str], value: str, k: int,
                    rank_col: str = "rank", descending: bool = True) -> DataFrame:
    """Rows ranked at most ``k`` within ``partition`` (ties share a rank, gaps after).

    The ``rank() <= k`` filter lets Spark insert a partial group limit before
    the shuffle, so at most about k rows per group and input partition move.
    """
    order = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()
    w = Window.partitionBy(*partition).orderBy(order)
    return df.withColumn(rank_col, F.rank().over(w)).filter(F.col(rank_col) <= k)
