"""Leave rows out of an exchange when their keys can't be on the other side of a join.

The keys' hashes mark places in a bitmap. A row whose place is unmarked has no partner. The bitmap grows with
the keys up to a fixed size; beyond that more and more rows pass without a partner. A join must
follow in any case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_WORDS = 1 << 19  # of 64 places each: 4 MB
_PLACES_PER_KEY = 16


def may_hold(keys: DataFrame, column: str) -> Column:
    """A condition on another table's ``column``: whether ``keys`` (one column of well scrambled longs) may hold it. The keys are counted first, so they should be stored."""
    words = min(MAX_WORDS, keys.count() * _PLACES_PER_KEY // 64 + 1)
    place = F.pmod(F.col("key"), F.lit(words * 64))
    marked = (keys.toDF("key").select(F.floor(place / 64).alias("word"), F.expr(
        "shiftleft(1L, cast(pmod(key, 64) as int))").alias("bits")).groupBy("word").agg(F.bit_or("bits").alias("bits")))
    every = keys.sparkSession.range(words).withColumnRenamed("id", "word").join(marked, "word", "left")
    # At most one row for each word, however many keys there are.
    bitmap = every.agg(F.transform(F.sort_array(F.collect_list(F.struct("word", F.coalesce("bits", F.lit(0)).alias("bits")))),
                                   lambda word: word["bits"])).scalar()
    own = F.pmod(F.col(column), F.lit(words * 64))
    return F.getbit(F.get(bitmap, F.floor(own / 64).cast("int")), F.pmod(F.col(column), F.lit(64)).cast("int")) == 1
