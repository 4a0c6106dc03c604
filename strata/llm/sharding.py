"""Assign records to weighted shards by rendezvous hashing.

Every (record key, shard) pair gets a uniform hash ``u``, and the record goes to the shard with
the highest ``weight / -ln(u)``. A shard wins a share of the records in proportion to its weight.
A new shard changes no other shard's scores, so it only takes records into itself; a removed one
only gives its own away. Nothing is stored or exchanged to decide a record's shard.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.sources.landing import table_path


def _score(keys: Sequence[str], shard: int, weight: float) -> Column:
    uniform = (F.shiftrightunsigned(F.xxhash64(*keys, F.lit(shard)), 12) + 0.5) / float(1 << 52)
    return F.lit(float(weight)) / -F.ln(uniform)


def assign_shard(keys: Sequence[str], weights: Sequence[float]) -> Column:
    """The shard (0 to ``len(weights) - 1``) of a record with the given key columns.

    Records with equal keys share a shard, those whose keys are all null too.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("weights must be positive, one for each shard")
    scored = [F.struct(_score(keys, shard, weight).alias("score"), F.lit(shard).alias("shard"))
              for shard, weight in enumerate(weights)]
    return F.array_max(F.array(*scored))["shard"]


def number_slots(df: DataFrame, shard: str, order: Sequence[str], slot: str = "slot",
                 rows_per_bucket: int = 10_000) -> DataFrame:
    """Number the rows of each shard from 0 without gaps.

    A shard may hold more rows than one task should sort, so its rows are spread over hash
    buckets. Each bucket numbers its own rows, and a table of the buckets' row counts gives
    each the number it starts from. Rows that tie in all ``order`` columns are numbered in any
    order.
    """
    buckets = max(1, df.select(shard).count() // rows_per_bucket)
    dealt = df.withColumn("_bucket", F.pmod(F.xxhash64(order[0], F.lit("slot")), F.lit(buckets)))
    before = Window.partitionBy(shard).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = (dealt.groupBy(shard, "_bucket").agg(F.count(F.lit(1)).alias("_rows"))
              .select(shard, "_bucket",
                      F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start")))
    own = Window.partitionBy(shard, "_bucket").orderBy(*order)
    return (dealt.withColumn("_own", F.row_number().over(own))
            .join(starts, [shard, "_bucket"])
            .withColumn(slot, (F.col("_start") + F.col("_own") - 1).cast("long"))
            .drop("_bucket", "_own", "_start"))


def shard_documents(spark: SparkSession, source_dir: str, shards: int = 16) -> DataFrame:
    """Deal all documents to equally weighted shards by ``doc_id``.

    Returns each document's size in bytes plus 1, the CRC-32 of its text (0 for a null or empty
    one), its shard, its slot there, and the shard it would have if there were one more.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    grown = assign_shard(["doc_id"], [1.0] * (shards + 1))
    rows = (spark.read.parquet(table_path(source_dir, "documents"))
            .select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                    F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"),
                    assign_shard(["doc_id"], [1.0] * shards).alias("shard"),
                    grown.alias("grown_shard")))
    return (number_slots(rows, "shard", ["doc_id", "size", "text_crc32"])
            .select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"))
