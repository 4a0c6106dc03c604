"""Revenue as it was known when the books were closed each month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.columns import month_start, order_time
from strata.operators.dedup import LINE_KEY, LINE_ORDER, latest_by_key
from strata.plans import sql_fragments as q
from strata.session import configure
from strata.sources.landing import Sources

FIRST_CLOSE, LAST_CLOSE = dt.date(2024, 2, 1), dt.date(2025, 1, 1)
_SUMS = ("lines", "priced", "revenue")


def restatements(lines: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Lines, revenue and its change per monthly close and order month.

    A delivery counts from the first close after it until the close that knows a newer one of the same line. It is
    added to its order month at the former and taken off at the latter, so every delivery is read once
    however many closes there are. A month's row at a close is the sum of these changes so far.
    """
    landed = F.add_months(F.trunc(F.to_date("delivered_at"), "month"), 1)
    known = lines.withColumn("close_date", F.greatest(landed, F.lit(first))).filter(F.col("close_date") <= F.lit(last))
    current = latest_by_key(known.drop("_rescued_data"), [*LINE_KEY, "close_date"], [*LINE_ORDER, "order_date"])
    replaced = F.lead("close_date").over(Window.partitionBy(*LINE_KEY).orderBy("close_date"))
    amount = F.col("total_amount").cast("decimal(38,6)")
    dated = current.select(month_start(order_time("order_date")).alias("order_month"), amount.alias("amount"), F.filter(
        F.array(F.struct("close_date", F.lit(1).alias("sign")), F.struct(replaced.alias("close_date"), F.lit(-1).alias("sign"))),
        lambda change: change["close_date"].isNotNull()).alias("changes"))
    changes = (dated.select("order_month", "amount", F.inline("changes")).groupBy("order_month", "close_date").agg(
        F.sum("sign").alias("lines"), F.sum(F.when(F.col("amount").isNotNull(), F.col("sign")).otherwise(0)).alias("priced"),
        F.coalesce(F.sum(F.col("amount") * F.col("sign")), F.lit(0)).cast("decimal(38,6)").alias("revenue")))
    closes = F.sequence(F.min("close_date"), F.lit(last), F.expr("INTERVAL 1 MONTH"))
    none = changes.groupBy("order_month").agg(F.explode(closes).alias("close_date")).select(
        "order_month", "close_date", *(F.lit(0).cast(changes.schema[name].dataType).alias(name) for name in _SUMS))
    # One row for each order month and close from here on.
    each = changes.unionByName(none).groupBy("order_month", "close_date").agg(*(F.sum(name).alias(name) for name in _SUMS))
    so_far = Window.partitionBy("order_month").orderBy("close_date")
    totals = each.select("close_date", "order_month", *(F.sum(name).over(so_far).alias(name) for name in _SUMS),
                         F.col("revenue").alias("change"))
    return totals.select("close_date", "order_month", "lines", F.when(F.col("priced") > 0, F.col("revenue").cast("double"))
                         .alias("revenue"), F.round("change", 2).cast("double").alias("revenue_change"))


def revenue_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per order month as known at each monthly close of 2024."""
    configure(spark)
    return restatements(Sources(spark, source_dir).order_lines, FIRST_CLOSE, LAST_CLOSE)


REVENUE_RESTATEMENTS_SQL = f"""
WITH closes AS (SELECT CAST(unnest(generate_series(DATE '2024-02-01', DATE '2025-01-01', INTERVAL 1 MONTH)) AS DATE) AS c),
known AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT c, o.*, row_number() OVER (
      PARTITION BY c, order_id, customer_id, product_id
      ORDER BY delivered_at DESC NULLS LAST, delivery_file DESC NULLS LAST, total_amount DESC NULLS LAST,
               order_date DESC NULLS LAST) AS _rn
    FROM order_lines o JOIN closes ON o.delivered_at < c) WHERE _rn = 1),
sums AS (SELECT c, CAST(date_trunc('month', {q.order_time()}) AS DATE) AS m, count(*) AS lines, sum(total_amount) AS revenue
         FROM known GROUP BY 1, 2),
firsts AS (SELECT m, min(c) AS f FROM sums GROUP BY m),
filled AS (SELECT closes.c, firsts.m, coalesce(s.lines, 0) AS lines, s.revenue
           FROM closes JOIN firsts ON closes.c >= firsts.f
           LEFT JOIN sums s ON s.c = closes.c AND s.m IS NOT DISTINCT FROM firsts.m)
SELECT c AS close_date, m AS order_month, lines, revenue,
       round(coalesce(revenue, 0) - coalesce(lag(revenue) OVER (PARTITION BY m ORDER BY c), 0), 2) AS revenue_change
FROM filled"""
