"""Readers for the landing datasets and their declared schemas.

A source folder holds one Parquet dataset per table, named ``<table>.parquet``.
Reads are plain ``spark.read.parquet`` so column pruning and filter pushdown
reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampNTZType)

CUSTOMERS, PRODUCTS, ORDER_LINES, REGIONS = "customers", "products", "order_lines", "regions"
# The datasets ingested into bronze, each with its own landing folder and checkpoint.
DATASETS = [ORDER_LINES, CUSTOMERS, PRODUCTS]


def _s(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


# Landing schemas as delivered, including the loader's rescue column and the landing metadata.
LANDING_SCHEMAS = {
    CUSTOMERS: _s(("customer_id", LongType()), ("first_name", StringType()),
                  ("last_name", StringType()), ("email", StringType()), ("region_id", IntegerType()),
                  ("_rescued_data", StringType()), ("delivery_file", StringType()),
                  ("delivered_at", TimestampNTZType())),
    PRODUCTS: _s(("product_id", LongType()), ("product_name", StringType()),
                 ("category", StringType()), ("brand", StringType()), ("price", DoubleType()),
                 ("description", StringType()), ("updated_at", TimestampNTZType()),
                 ("_rescued_data", StringType()), ("delivery_file", StringType()),
                 ("delivered_at", TimestampNTZType())),
    ORDER_LINES: _s(("order_id", LongType()), ("customer_id", LongType()),
                    ("product_id", LongType()), ("order_date", StringType()),
                    ("total_amount", DoubleType()), ("_rescued_data", StringType()),
                    ("delivery_file", StringType()), ("delivered_at", TimestampNTZType())),
    REGIONS: _s(("region_id", IntegerType()), ("region_name", StringType()),
                ("_rescued_data", StringType())),
}

# The order schema a landed batch must conform to: all five columns required, values nullable.
ORDER_SCHEMA = _s(("order_id", LongType()), ("customer_id", LongType()), ("product_id", LongType()),
                  ("order_date", StringType()), ("total_amount", DoubleType()))


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read dataset ``name`` from a source folder."""
    return spark.read.parquet(table_path(source_dir, name))


class Sources:
    """The four retail datasets of one source folder."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.source_dir, name)

    @property
    def customers(self) -> DataFrame:
        return self.read(CUSTOMERS)

    @property
    def products(self) -> DataFrame:
        return self.read(PRODUCTS)

    @property
    def order_lines(self) -> DataFrame:
        return self.read(ORDER_LINES)

    @property
    def regions(self) -> DataFrame:
        return self.read(REGIONS)
