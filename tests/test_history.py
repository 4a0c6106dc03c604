"""Product change history jobs and monthly closes against expected-result SQL, and the history laws."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from strata.operators.positions import carry_forward, running_totals
from strata.plans import closes


def test_running_totals_match_a_window(spark):
    df = spark.range(3000).select((F.col("id") % 3).alias("g"), F.col("id"), (F.col("id") % 7).alias("a"),
                                  F.when(F.col("id") % 5 > 0, F.col("id")).alias("b"))
    w = Window.partitionBy("g").orderBy("id")
    want = df.select("g", "id", F.sum("a").over(w).alias("a"), F.coalesce(F.sum("b").over(w), F.lit(0)).alias("b"))
    got = running_totals(df, [F.col("id").asc()], ["g"], ["a", "b"], buckets=6)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    last = carry_forward(df, "id", ["g"], "b", buckets=6).collect()
    want = {row.id: row.b for row in df.withColumn("b", F.last("b", ignorenulls=True).over(w)).collect()}
    assert {row.id: row.b for row in last} == want
