"""Exploration queries over the silver snapshots.

These are the questions the cleaning jobs answer along the way: customers per
mail domain, the customers of one domain, a preview, three rankings of orders
per year, and the two named SQL functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.udfs import register_discount_function, register_upper_function
from strata.operators.positions import ordered_positions
from strata.operators.ranking import add_rankings
from strata.plans import sql_fragments as q
from strata.plans.silver import clean_customers, clean_orders
from strata.session import configure
from strata.sources.landing import CUSTOMERS, ORDER_LINES, PRODUCTS, Sources

DEFAULT_DOMAIN = "mailbox.example"


def count_by_domain(silver_customers: DataFrame) -> DataFrame:
    """Customers per mail domain with a unique position, largest first.

    ``total_customers`` counts rows with a non-NULL customer_id (a customer
    delivered twice counts twice); NULL domains form one group. Ties are
    ordered by domain, NULL last. The position is computed without a global
    single-task window.
    """
    counts = silver_customers.groupBy("domains").agg(
        F.count("customer_id").alias("total_customers"))
    ranked = ordered_positions(counts, [F.col("total_customers").desc(),
                                        F.col("domains").asc_nulls_last()])
    return (ranked.select("domains", "total_customers", F.col("position").cast("int"))
            .orderBy("position"))


def customers_per_domain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count customers per mail domain, largest first."""
    configure(spark)
    return count_by_domain(clean_customers(Sources(spark, source_dir).read(CUSTOMERS)))


def customers_of_domain(spark: SparkSession, source_dir: str,
                        domain: str = DEFAULT_DOMAIN) -> DataFrame:
    """Silver customers whose domain equals ``domain`` exactly (case and spaces matter)."""
    configure(spark)
    return clean_customers(Sources(spark, source_dir).read(CUSTOMERS)) \
        .filter(F.col("domains") == F.lit(domain))


def preview_four_customers(spark: SparkSession, source_dir: str, n: int = 4) -> DataFrame:
    """Four rows of the silver customer snapshot, in no particular order."""
    configure(spark)
    return clean_customers(Sources(spark, source_dir).read(CUSTOMERS)).limit(n)


# Ties on amount are broken by these columns for the unique position only; the last two make
# the order total for rows that agree on the first four but are not identical.
RANKING_TIE_BREAK = ["order_id", "product_id", "delivered_at", "delivery_file", "customer_id",
                     "order_date"]


def rank_orders_per_year(silver_orders: DataFrame) -> DataFrame:
    """Add ``flag`` (dense rank), ``rank_flag`` (rank) and ``row_num`` within each year by amount."""
    return add_rankings(silver_orders, ["year"], "total_amount", descending=True,
                        tie_break=[F.col(c).asc_nulls_last() for c in RANKING_TIE_BREAK])


def order_rankings_per_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank orders within each year by amount three ways."""
    configure(spark)
    return rank_orders_per_year(clean_orders(Sources(spark, source_dir).read(ORDER_LINES)))


def brand_upper(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upper-case brands through a Python function registered by name and called from SQL."""
    configure(spark)
    fn = register_upper_function(spark)
    Sources(spark, source_dir).read(PRODUCTS).createOrReplaceTempView("products")
    return spark.sql(f"SELECT product_id, brand, {fn}(brand) AS brand_upper FROM products")


def discount_price_sql(spark: SparkSession, source_dir: str) -> DataFrame:
    """Query the discounted price through a SQL function over a products view."""
    configure(spark)
    fn = register_discount_function(spark)
    Sources(spark, source_dir).read(PRODUCTS).createOrReplaceTempView("products")
    return spark.sql(f"SELECT product_id, price, {fn}(price) AS discount_price FROM products")


CUSTOMERS_PER_DOMAIN_SQL = f"""
WITH d AS (SELECT {q.email_domain()} AS domains, customer_id FROM customers),
c AS (SELECT domains, count(customer_id) AS total_customers FROM d GROUP BY domains)
SELECT domains, total_customers,
       CAST(row_number() OVER (ORDER BY total_customers DESC, domains ASC NULLS LAST) AS INTEGER)
         AS position
FROM c"""

CUSTOMERS_OF_DOMAIN_SQL = f"""
SELECT * FROM (
  SELECT customer_id, email, region_id, delivery_file, delivered_at,
         {q.email_domain()} AS domains, first_name || ' ' || last_name AS full_name
  FROM customers) WHERE domains = '{DEFAULT_DOMAIN}'"""

ORDER_RANKINGS_PER_YEAR_SQL = f"""
WITH s AS (
  SELECT order_id, customer_id, product_id, {q.order_time()} AS order_date, total_amount,
         delivery_file, delivered_at, CAST(year({q.order_time()}) AS INTEGER) AS year
  FROM order_lines)
SELECT *,
  CAST(dense_rank() OVER (PARTITION BY year ORDER BY total_amount DESC NULLS LAST) AS INTEGER)
    AS flag,
  CAST(rank() OVER (PARTITION BY year ORDER BY total_amount DESC NULLS LAST) AS INTEGER)
    AS rank_flag,
  CAST(row_number() OVER (PARTITION BY year ORDER BY total_amount DESC NULLS LAST,
    order_id ASC NULLS LAST, product_id ASC NULLS LAST, delivered_at ASC NULLS LAST,
    delivery_file ASC NULLS LAST, customer_id ASC NULLS LAST, order_date ASC NULLS LAST)
    AS INTEGER) AS row_num
FROM s"""

# DuckDB's upper agrees with full Unicode case mapping except for a few letters such as 'ß'.
BRAND_UPPER_SQL = "SELECT product_id, brand, upper(brand) AS brand_upper FROM products"

DISCOUNT_PRICE_SQL = "SELECT product_id, price, price * 0.90::DOUBLE AS discount_price FROM products"
