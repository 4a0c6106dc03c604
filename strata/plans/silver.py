"""Silver layer: cleaned snapshots rebuilt in full from bronze.

Each transform is a projection over the bronze rows (one output row per input
row; copies and repeated keys stay), so a rebuild is a single scan-and-write
stage with no shuffle. Jobs overwrite the silver dataset and register it as a
named table when it is not registered yet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import email_domain, full_name, order_time
from strata.functions.udfs import register_discount_function
from strata.plans import sql_fragments as q
from strata.session import configure, fresh_work_dir
from strata.sources.landing import CUSTOMERS, ORDER_LINES, PRODUCTS, REGIONS, Sources
from strata.sources.store import TableStore

RESCUE = "_rescued_data"
SILVER_DATABASE = "silver"


def clean_customers(bronze: DataFrame) -> DataFrame:
    """Add the mail domain and full name; drop the name parts and the rescue column."""
    return (bronze.drop(RESCUE)
            .withColumns({"domains": email_domain("email"),
                          "full_name": full_name("first_name", "last_name")})
            .drop("first_name", "last_name"))


def clean_orders(bronze: DataFrame) -> DataFrame:
    """Replace the order date text with the parsed order time and add its year."""
    return (bronze.drop(RESCUE)
            .withColumn("order_date", order_time("order_date"))
            .withColumn("year", F.year("order_date")))


def clean_products(bronze: DataFrame, discount_function: str) -> DataFrame:
    """Add ``discount_price`` through the named SQL function; drop the rescue column."""
    return bronze.drop(RESCUE).withColumn("discount_price",
                                          F.expr(f"{discount_function}(price)"))


def clean_regions(regions: DataFrame) -> DataFrame:
    return regions.drop(RESCUE)


class SilverTables:
    """The silver tables, read by their names."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    def _named(self, name: str) -> DataFrame:
        return self.spark.table(f"{SILVER_DATABASE}.{name}")

    @property
    def customers(self) -> DataFrame:
        return self._named("customers")

    @property
    def products(self) -> DataFrame:
        return self._named("products")

    @property
    def order_lines(self) -> DataFrame:
        return self._named("orders")

    @property
    def regions(self) -> DataFrame:
        return self._named("regions")


def _store(spark: SparkSession, store: TableStore | None) -> TableStore:
    return store or TableStore(spark, fresh_work_dir(spark, "silver"), SILVER_DATABASE)


def build_silver_customers(spark: SparkSession, bronze: DataFrame, store: TableStore | None = None,
                           name_parts: bool = False) -> DataFrame:
    """With ``name_parts`` the snapshot also keeps first and last names, which tell apart deliveries that agree
    in all else; the customer dimension needs them to pick the latest."""
    cleaned = clean_customers(bronze)
    if name_parts:
        cleaned = clean_customers(bronze.withColumns({"_first": F.col("first_name"), "_last": F.col("last_name")})) \
            .withColumnsRenamed({"_first": "first_name", "_last": "last_name"})
    return _store(spark, store).overwrite(cleaned, "customers")


def build_silver_orders(spark: SparkSession, bronze: DataFrame,
                        store: TableStore | None = None) -> DataFrame:
    return _store(spark, store).overwrite(clean_orders(bronze), "orders")


def build_silver_products(spark: SparkSession, bronze: DataFrame,
                          store: TableStore | None = None) -> DataFrame:
    fn = register_discount_function(spark, database=SILVER_DATABASE)
    return _store(spark, store).overwrite(clean_products(bronze, fn), "products")


def build_silver_regions(spark: SparkSession, regions: DataFrame,
                         store: TableStore | None = None) -> DataFrame:
    return _store(spark, store).overwrite(clean_regions(regions), "regions")


# -- jobs over a source folder ---------------------------------------------------------

def silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the silver customer snapshot from every bronze customer row."""
    configure(spark)
    return build_silver_customers(spark, Sources(spark, source_dir).read(CUSTOMERS))


def silver_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the silver order snapshot: order time parsed, year added."""
    configure(spark)
    return build_silver_orders(spark, Sources(spark, source_dir).read(ORDER_LINES))


def silver_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the silver product snapshot with the discounted price."""
    configure(spark)
    return build_silver_products(spark, Sources(spark, source_dir).read(PRODUCTS))


def silver_regions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copy the region lookup into silver without the rescue column."""
    configure(spark)
    return build_silver_regions(spark, Sources(spark, source_dir).read(REGIONS))


SILVER_CUSTOMERS_SQL = f"""
SELECT customer_id, email, region_id, delivery_file, delivered_at,
       {q.email_domain()} AS domains,
       first_name || ' ' || last_name AS full_name
FROM customers"""

SILVER_ORDERS_SQL = f"""
SELECT order_id, customer_id, product_id, {q.order_time()} AS order_date, total_amount,
       delivery_file, delivered_at, CAST(year({q.order_time()}) AS INTEGER) AS year
FROM order_lines"""

SILVER_PRODUCTS_SQL = """
SELECT product_id, product_name, category, brand, price, description, updated_at,
       delivery_file, delivered_at, price * 0.90::DOUBLE AS discount_price
FROM products"""

SILVER_REGIONS_SQL = "SELECT region_id, region_name FROM regions"
