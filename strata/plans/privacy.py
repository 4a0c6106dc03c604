"""Erase personal data of customers who no longer order, in every layer that holds it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import order_time, timestamp_literal
from strata.plans import gold, silver
from strata.plans import sql_fragments as q
from strata.session import configure, fresh_work_dir
from strata.sources.landing import CUSTOMERS, Sources
from strata.sources.store import TableStore

BRONZE_DATABASE = "bronze"
# Delivered columns that name or reach a person, or may do so.
PERSONAL = ["first_name", "last_name", "email", "_rescued_data"]
# What the customer dimension derives from them.
PERSONAL_IN_DIMENSION = ["email", "domains", "full_name"]
# Customers whose last order was before this instant are inactive.
INACTIVE_BEFORE = dt.datetime(2023, 1, 1)


def inactive_customers(lines: DataFrame, before: dt.datetime) -> DataFrame:
    """Customers with an order time, but none from ``before`` on. Those without any are not inactive."""
    return (lines.filter(F.col("customer_id").isNotNull()).groupBy("customer_id")
            .agg(F.max(order_time("order_date")).alias("last")).filter(F.col("last") < timestamp_literal(before))
            .select("customer_id"))


def erase(rows: DataFrame, customers: DataFrame, columns: list[str]) -> DataFrame:
    """Set ``columns`` to NULL in the rows of the given customers."""
    marked = rows.join(customers.withColumn("_erase", F.lit(True)), "customer_id", "left")
    return marked.select(*(F.when(F.col("_erase").isNull(), F.col(name)).alias(name) if name in columns else F.col(name)
                           for name in rows.columns))


def anonymize(spark: SparkSession, lines: DataFrame, bronze: TableStore, silver_store: TableStore, gold_store: TableStore,
              before: dt.datetime = INACTIVE_BEFORE) -> DataFrame:
    """Erase inactive customers from the stored deliveries, the silver table and the customer dimension.

    Dimension members stay with their surrogate keys, so facts keep their buyer. Each table moves to new
    files, and an interrupted run can be repeated. The files it leaves behind still hold the data until the storage's
    clean-up removes them. Returns the stored deliveries.
    """
    inactive = inactive_customers(lines, before).checkpoint()
    stored = bronze.commit(erase(bronze.read(CUSTOMERS), inactive, PERSONAL), CUSTOMERS)
    silver.build_silver_customers(spark, stored, silver_store, name_parts=True)
    members = gold_store.read(gold.DIM_CUSTOMER)
    if members is not None:
        gold_store.commit(erase(members, inactive, PERSONAL_IN_DIMENSION), gold.DIM_CUSTOMER)
    return stored


def anonymize_inactive_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store all customer deliveries and load the customer dimension, then erase who has not ordered for two years."""
    configure(spark)
    sources, work = Sources(spark, source_dir), fresh_work_dir(spark, "privacy")
    bronze, silver_store, gold_store = (TableStore(spark, f"{work}/{name}", name) for name in (
        BRONZE_DATABASE, silver.SILVER_DATABASE, gold.GOLD_DATABASE))
    stored = bronze.commit(sources.customers, CUSTOMERS)
    silver.build_silver_customers(spark, stored, silver_store, name_parts=True)
    loader = gold.GoldLoader(spark, gold_store, from_silver=True)
    loader.load_customers(silver.SilverTables(spark).customers, dt.datetime(2025, 1, 1))
    return anonymize(spark, sources.order_lines, bronze, silver_store, gold_store)


ANONYMIZE_INACTIVE_CUSTOMERS_SQL = f"""
WITH inactive AS (SELECT customer_id FROM order_lines WHERE customer_id IS NOT NULL
                  GROUP BY customer_id HAVING max({q.order_time()}) < TIMESTAMP '2023-01-01')
SELECT c.customer_id, CASE WHEN i.customer_id IS NULL THEN first_name END AS first_name,
       CASE WHEN i.customer_id IS NULL THEN last_name END AS last_name,
       CASE WHEN i.customer_id IS NULL THEN email END AS email, region_id,
       CASE WHEN i.customer_id IS NULL THEN _rescued_data END AS _rescued_data, delivery_file, delivered_at
FROM customers c LEFT JOIN inactive i ON c.customer_id = i.customer_id"""
