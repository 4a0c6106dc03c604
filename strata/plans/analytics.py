"""Business analytics over the current order lines and the latest master data.

Every query starts from the current lines (one row per order, customer and
product, re-deliveries resolved) and follows one shape: aggregate first, on
the query's grouping plus the member key, so Spark combines rows on the map
side and the guest-checkout account collapses to a handful of rows before any
shuffle; then join the small per-member results to the latest customer or
product rows; then aggregate to the final grain. Top-k queries filter on a
window rank, which lets Spark keep only k rows per group before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import month_start, order_time, timestamp_literal
from strata.operators.dedup import current_lines, latest_customers, latest_products
from strata.operators.positions import ordered_positions
from strata.operators.ranking import top_k_with_ties
from strata.plans import sql_fragments as q
from strata.session import checkpoint_root, configure
from strata.sources.landing import Sources


def lines_for_analysis(order_lines: DataFrame) -> DataFrame:
    """Current lines without the rescue column.

    The rescue column is the last tie-break of the current-line choice, so
    dropping it first leaves every other column of the winner unchanged while
    letting the scan skip it.
    """
    return current_lines(order_lines.drop("_rescued_data"))


def dated_lines(order_lines: DataFrame) -> DataFrame:
    """Current lines with the parsed order time, its year and its month."""
    t = order_time("order_date")
    return (lines_for_analysis(order_lines)
            .withColumn("order_time", t)
            .withColumn("year", F.year("order_time"))
            .withColumn("month", month_start("order_time")))


def _src(spark: SparkSession, source_dir: str) -> Sources:
    configure(spark)
    return Sources(spark, source_dir)


# -- revenue --------------------------------------------------------------------------------

def revenue_per_year(lines: DataFrame) -> DataFrame:
    return lines.groupBy("year").agg(F.count(F.lit(1)).alias("lines"),
                                     F.countDistinct("order_id").alias("orders"),
                                     F.sum("total_amount").alias("revenue"))


def revenue_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly order lines, orders and revenue."""
    return revenue_per_year(dated_lines(_src(spark, source_dir).order_lines))


def revenue_per_region_year(lines: DataFrame, customers: DataFrame, regions: DataFrame) -> DataFrame:
    per_customer = lines.groupBy("year", "customer_id").agg(F.sum("total_amount").alias("rev"))
    home = latest_customers(customers.drop("_rescued_data")).select("customer_id", "region_id")
    with_region = per_customer.join(home, "customer_id", "left")
    names = regions.select("region_id", "region_name")
    named = with_region.join(names, "region_id", "left")
    return named.groupBy("year", "region_id", "region_name").agg(
        F.sum("rev").alias("revenue"), F.count("customer_id").alias("customers"))


def revenue_by_region_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and distinct buyers per customer home region and order year."""
    s = _src(spark, source_dir)
    return revenue_per_region_year(dated_lines(s.order_lines), s.customers, s.regions)


def _category_of(products: DataFrame) -> DataFrame:
    """Latest category per product; description and rescue column only break later ties."""
    return latest_products(products.drop("description", "_rescued_data")).select(
        "product_id", "category")


def revenue_per_category_month(lines: DataFrame, products: DataFrame) -> DataFrame:
    per_product = lines.groupBy("month", "product_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("rev"))
    with_cat = per_product.join(_category_of(products), "product_id", "left")
    return with_cat.groupBy("month", "category").agg(F.sum("n").alias("lines"),
                                                     F.sum("rev").alias("revenue"))


def revenue_by_category_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue per product category (latest category of each product)."""
    s = _src(spark, source_dir)
    return revenue_per_category_month(dated_lines(s.order_lines), s.products)


def category_year_revenue(lines: DataFrame, products: DataFrame) -> DataFrame:
    per_product = (lines.filter(F.col("year").isNotNull())
                   .groupBy("year", "product_id").agg(F.sum("total_amount").alias("rev")))
    with_cat = per_product.join(_category_of(products), "product_id", "left")
    return with_cat.groupBy("category", "year").agg(F.sum("rev").alias("revenue"))


def year_over_year(revenue: DataFrame) -> DataFrame:
    """Add the previous calendar year's revenue of the same category and the growth rate."""
    prev = revenue.select(F.col("category").alias("p_category"), (F.col("year") + 1).alias("p_year"),
                          F.col("revenue").alias("prev_revenue"))
    joined = revenue.join(prev, F.col("category").eqNullSafe(F.col("p_category"))
                          & (F.col("year") == F.col("p_year")), "left")
    growth = F.when(F.col("prev_revenue") != 0,
                    (F.col("revenue") - F.col("prev_revenue")) / F.col("prev_revenue"))
    return joined.select("category", "year", "revenue", "prev_revenue", growth.alias("growth"))


def yoy_category_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year-over-year revenue growth per product category."""
    s = _src(spark, source_dir)
    return year_over_year(category_year_revenue(dated_lines(s.order_lines), s.products))


# -- rankings -------------------------------------------------------------------------------

def top_customers(lines: DataFrame, k: int = 10) -> DataFrame:
    per = (lines.filter(F.col("year").isNotNull() & F.col("customer_id").isNotNull())
           .groupBy("year", "customer_id").agg(F.sum("total_amount").alias("revenue"))
           .filter(F.col("revenue").isNotNull()))
    top = top_k_with_ties(per, ["year"], "revenue", k)
    return top.select("year", "customer_id", "revenue", F.col("rank").cast("int"))


def top_customers_per_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten customers with the highest revenue in each year, ties included."""
    return top_customers(dated_lines(_src(spark, source_dir).order_lines))


def top_products(lines: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    per = (lines.filter(F.col("product_id").isNotNull())
           .groupBy("product_id").agg(F.sum("total_amount").alias("revenue"))
           .filter(F.col("revenue").isNotNull()))
    with_cat = per.join(_category_of(products), "product_id", "inner")
    top = top_k_with_ties(with_cat, ["category"], "revenue", k)
    return top.select("category", "product_id", "revenue", F.col("rank").cast("int"))


def top_products_per_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five best-selling products by revenue in each category, ties included."""
    s = _src(spark, source_dir)
    return top_products(lines_for_analysis(s.order_lines), s.products)


# -- customers ------------------------------------------------------------------------------

def lifetime_summary(lines: DataFrame) -> DataFrame:
    return (lines.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.countDistinct("order_id").alias("orders"), F.count(F.lit(1)).alias("lines"),
        F.sum("total_amount").alias("revenue"), F.avg("total_amount").alias("avg_line_amount"),
        F.min("order_time").alias("first_order"), F.max("order_time").alias("last_order")))


def customer_lifetime_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-customer orders, lines, revenue, mean line amount and first and last order time."""
    return lifetime_summary(dated_lines(_src(spark, source_dir).order_lines))


def cohort_retention(lines: DataFrame) -> DataFrame:
    active = (lines.filter(F.col("customer_id").isNotNull() & F.col("order_time").isNotNull())
              .select("customer_id", "month").distinct())
    cohorts = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    spans = active.join(cohorts, "customer_id").withColumn(
        "months_since", F.months_between("month", "cohort_month").cast("int"))
    counts = spans.groupBy("cohort_month", "months_since").agg(
        F.count(F.lit(1)).alias("active_customers"))
    return (counts.join(sizes, "cohort_month")
            .withColumn("retention", F.col("active_customers") / F.col("cohort_size"))
            .select("cohort_month", "months_since", "active_customers", "cohort_size", "retention"))


def monthly_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each first-order monthly cohort still ordering in later months."""
    return cohort_retention(dated_lines(_src(spark, source_dir).order_lines))


def running_spend(lines: DataFrame) -> DataFrame:
    """Each customer's cumulative spend after every line, in (order time, order, product) order.

    The running sum is computed over range buckets of (customer, order time), so
    the guest account's lines are spread over many tasks.
    """
    dated = lines.filter(F.col("customer_id").isNotNull() & F.col("order_time").isNotNull())
    order = [F.col("order_time").asc(), F.col("order_id").asc_nulls_last(),
             F.col("product_id").asc_nulls_last()]
    out = ordered_positions(dated, order, ["customer_id"], position_col="_pos",
                            value="total_amount", running_col="running_revenue")
    return out.select("order_id", "customer_id", "product_id", "order_time", "total_amount",
                      F.col("running_revenue").cast("double"))


def running_spend_per_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's cumulative spend after every order line, in order time."""
    return running_spend(dated_lines(_src(spark, source_dir).order_lines))


# Recency is measured up to this instant.
RFM_AS_OF = dt.datetime(2025, 1, 1)


def _cumulative(values: DataFrame, col: str, descending: bool) -> DataFrame:
    """For each distinct value, how many members have a value at or beyond it (ties included)."""
    counts = values.groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    order = F.col(col).desc() if descending else F.col(col).asc()
    return ordered_positions(counts, [order], position_col="_pos", value="_n",
                             running_col=f"_cum_{col}").drop("_n", "_pos")


def rfm(lines: DataFrame, as_of: dt.datetime = RFM_AS_OF) -> DataFrame:
    ref = timestamp_literal(as_of, "timestamp")
    buyers = (lines.filter(F.col("customer_id").isNotNull())
              .groupBy("customer_id").agg(F.max("order_time").alias("_last"),
                                          F.countDistinct("order_id").alias("frequency"),
                                          F.coalesce(F.sum("total_amount"), F.lit(0.0))
                                          .alias("monetary"))
              .filter(F.col("_last").isNotNull()))
    seconds = F.unix_timestamp(ref) - F.unix_timestamp("_last")
    # Materialized once: floating-point sums recomputed in another job may differ in the last
    # bit, and the scores join back on the exact values.
    checkpoint_root(lines.sparkSession)
    members = (buyers.withColumn("recency_days", F.floor(seconds / 86400).cast("int"))
               .drop("_last").checkpoint(eager=True))
    n = members.count()
    out = members
    for col, desc, score in [("recency_days", True, "r_score"), ("frequency", False, "f_score"),
                             ("monetary", False, "m_score")]:
        cum = _cumulative(members, col, desc)
        out = out.join(cum, col, "left").withColumn(
            score, F.ceil(F.lit(5.0) * F.col(f"_cum_{col}") / F.lit(n)).cast("int"))
    return out.select("customer_id", "recency_days", "frequency", "monetary", "r_score", "f_score",
                      "m_score")


def rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recency, frequency and monetary scores from 1 to 5 per customer."""
    return rfm(dated_lines(_src(spark, source_dir).order_lines))


def customers_in_regions(customers: DataFrame, regions: DataFrame) -> DataFrame:
    counts = latest_customers(customers.drop("_rescued_data")).groupBy("region_id").agg(
        F.count(F.lit(1)).alias("customers"))
    return counts.join(regions.select("region_id", "region_name"), "region_id", "left").select(
        "region_id", "region_name", "customers")


def customers_per_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of current customers per home region."""
    s = _src(spark, source_dir)
    return customers_in_regions(s.customers, s.regions)


def email_changes(customers: DataFrame) -> DataFrame:
    return (customers.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("deliveries"), F.countDistinct("email").alias("distinct_emails"),
        F.min("delivered_at").alias("first_landed"), F.max("delivered_at").alias("last_landed")))


def customer_email_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer, how often it was delivered and how many different emails it used."""
    return email_changes(_src(spark, source_dir).customers)


# -- approximate ----------------------------------------------------------------------------

def approx_distinct_customers_per_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct buyers per order month (HyperLogLog++, 1% relative error)."""
    lines = dated_lines(_src(spark, source_dir).order_lines)
    return lines.groupBy("month").agg(
        F.approx_count_distinct("customer_id", rsd=0.01).cast("long").alias("customers"))


def approx_amount_quantiles_per_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line amounts per year."""
    lines = dated_lines(_src(spark, source_dir).order_lines).filter(
        F.col("year").isNotNull() & F.col("total_amount").isNotNull())
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], 10000)
    return lines.groupBy("year").agg(q.alias("_q")).select(
        "year", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"))


# Products at or above this share of the lines are reported.
HEAVY_HITTER_SHARE = 0.0005


def approx_top_products(spark: SparkSession, source_dir: str,
                        min_share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Products that appear in at least ``min_share`` of the current lines.

    Counts are exact (a map-side combined group-by), which satisfies any
    approximation bound; only the total line count reaches the driver.
    """
    lines = lines_for_analysis(_src(spark, source_dir).order_lines).filter(
        F.col("product_id").isNotNull())
    counts = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("lines"))
    total = lines.count()
    return counts.filter(F.col("lines") >= F.lit(min_share * total))


# -- DuckDB statements of the expected results -----------------------------------------------------------

def _dated() -> str:
    return f"""{q.current_lines()},
dated AS (
  SELECT *, {q.order_time()} AS order_time,
         CAST(year({q.order_time()}) AS INTEGER) AS year,
         CAST(date_trunc('month', {q.order_time()}) AS DATE) AS month
  FROM current_lines)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes)


def _latest_customers() -> str:
    return q.latest_customers()


def _latest_products() -> str:
    return q.latest_products()


REVENUE_BY_YEAR_SQL = f"""{_with(_dated())}
SELECT year, count(*) AS lines, count(DISTINCT order_id) AS orders, sum(total_amount) AS revenue
FROM dated GROUP BY year"""

REVENUE_BY_REGION_YEAR_SQL = f"""{_with(_dated(), _latest_customers())}
SELECT d.year, c.region_id, r.region_name, sum(d.total_amount) AS revenue,
       count(DISTINCT d.customer_id) AS customers
FROM dated d LEFT JOIN latest_customers c USING (customer_id)
LEFT JOIN regions r ON r.region_id = c.region_id
GROUP BY d.year, c.region_id, r.region_name"""

REVENUE_BY_CATEGORY_MONTH_SQL = f"""{_with(_dated(), _latest_products())}
SELECT d.month, p.category, count(*) AS lines, sum(d.total_amount) AS revenue
FROM dated d LEFT JOIN latest_products p USING (product_id)
GROUP BY d.month, p.category"""

YOY_CATEGORY_GROWTH_SQL = f"""{_with(_dated(), _latest_products())},
r AS (SELECT p.category, d.year, sum(d.total_amount) AS revenue
      FROM dated d LEFT JOIN latest_products p USING (product_id)
      WHERE d.year IS NOT NULL GROUP BY p.category, d.year)
SELECT r.category, r.year, r.revenue, p.revenue AS prev_revenue,
       CASE WHEN p.revenue <> 0 THEN (r.revenue - p.revenue) / p.revenue END AS growth
FROM r LEFT JOIN r p ON p.category IS NOT DISTINCT FROM r.category AND p.year = r.year - 1"""

TOP_CUSTOMERS_PER_YEAR_SQL = f"""{_with(_dated())},
r AS (SELECT year, customer_id, sum(total_amount) AS revenue FROM dated
      WHERE year IS NOT NULL AND customer_id IS NOT NULL GROUP BY year, customer_id
      HAVING sum(total_amount) IS NOT NULL)
SELECT * FROM (SELECT year, customer_id, revenue,
  CAST(rank() OVER (PARTITION BY year ORDER BY revenue DESC) AS INTEGER) AS rank FROM r)
WHERE rank <= 10"""

TOP_PRODUCTS_PER_CATEGORY_SQL = f"""{_with(_dated(), _latest_products())},
r AS (SELECT p.category, d.product_id, sum(d.total_amount) AS revenue
      FROM dated d JOIN latest_products p USING (product_id)
      GROUP BY p.category, d.product_id HAVING sum(d.total_amount) IS NOT NULL)
SELECT * FROM (SELECT category, product_id, revenue,
  CAST(rank() OVER (PARTITION BY category ORDER BY revenue DESC) AS INTEGER) AS rank FROM r)
WHERE rank <= 5"""

CUSTOMER_LIFETIME_SUMMARY_SQL = f"""{_with(_dated())}
SELECT customer_id, count(DISTINCT order_id) AS orders, count(*) AS lines,
       sum(total_amount) AS revenue, avg(total_amount) AS avg_line_amount,
       min(order_time) AS first_order, max(order_time) AS last_order
FROM dated WHERE customer_id IS NOT NULL GROUP BY customer_id"""

MONTHLY_COHORT_RETENTION_SQL = f"""{_with(_dated())},
active AS (SELECT DISTINCT customer_id, month FROM dated
           WHERE customer_id IS NOT NULL AND order_time IS NOT NULL),
cohorts AS (SELECT customer_id, min(month) AS cohort_month FROM active GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month),
counts AS (SELECT c.cohort_month, CAST(datediff('month', c.cohort_month, a.month) AS INTEGER)
                    AS months_since, count(*) AS active_customers
           FROM active a JOIN cohorts c USING (customer_id) GROUP BY 1, 2)
SELECT counts.cohort_month, months_since, active_customers, cohort_size,
       active_customers / cohort_size AS retention
FROM counts JOIN sizes USING (cohort_month)"""

RUNNING_SPEND_PER_CUSTOMER_SQL = f"""{_with(_dated())}
SELECT order_id, customer_id, product_id, order_time, total_amount,
       coalesce(sum(total_amount) OVER (PARTITION BY customer_id
         ORDER BY order_time, order_id, product_id NULLS LAST
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS running_revenue
FROM dated WHERE customer_id IS NOT NULL AND order_time IS NOT NULL"""

RFM_SCORES_SQL = f"""{_with(_dated())},
b AS (SELECT customer_id, max(order_time) AS last, count(DISTINCT order_id) AS frequency,
             coalesce(sum(total_amount), 0) AS monetary
      FROM dated WHERE customer_id IS NOT NULL GROUP BY customer_id
      HAVING max(order_time) IS NOT NULL),
m AS (SELECT customer_id,
        CAST(floor(epoch(TIMESTAMP '2025-01-01 00:00:00' - last) / 86400) AS INTEGER)
          AS recency_days, frequency, monetary FROM b),
n AS (SELECT count(*) AS n FROM m)
SELECT customer_id, recency_days, frequency, monetary,
  CAST(ceil(5.0 * (SELECT count(*) FROM m m2 WHERE m2.recency_days >= m.recency_days) / n)
       AS INTEGER) AS r_score,
  CAST(ceil(5.0 * (SELECT count(*) FROM m m2 WHERE m2.frequency <= m.frequency) / n)
       AS INTEGER) AS f_score,
  CAST(ceil(5.0 * (SELECT count(*) FROM m m2 WHERE m2.monetary <= m.monetary) / n)
       AS INTEGER) AS m_score
FROM m, n"""

CUSTOMERS_PER_REGION_SQL = f"""{_with(_latest_customers())}
SELECT c.region_id, r.region_name, count(*) AS customers
FROM latest_customers c LEFT JOIN regions r USING (region_id)
GROUP BY c.region_id, r.region_name"""

CUSTOMER_EMAIL_CHANGES_SQL = """
SELECT customer_id, count(*) AS deliveries, count(DISTINCT email) AS distinct_emails,
       min(delivered_at) AS first_landed, max(delivered_at) AS last_landed
FROM customers WHERE customer_id IS NOT NULL GROUP BY customer_id"""
