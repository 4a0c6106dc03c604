"""The order fact: current order lines carrying dimension keys.

The fact stores the business keys (order_id, customer_id, product_id) next to
the dimension keys, so a line whose customer or product has not landed yet is
stored once, matched NULL-safely on later loads, and gets its key when the
member arrives. ``DimProductKey`` is the product_id of a product that has an
active version; ``DimCustomerKey`` comes from the type 1 customer dimension.

A load merges a batch of silver order rows: the current line per key wins over
the stored one (greatest delivered_at, delivery_file, amount), so merging the
same batch twice changes nothing. Stored lines whose keys are already filled
skip the lookups; only new, replaced and still-orphaned lines are looked up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.dedup import LINE_KEY, LINE_ORDER, latest_by_key

CUSTOMER_KEY, PRODUCT_KEY = "DimCustomerKey", "DimProductKey"
# Columns stored in the fact; customer_id and product_id are kept for merging, not returned.
STORED_COLUMNS = ["order_id", "customer_id", "product_id", "order_date", "total_amount", "year",
                  "delivery_file", "delivered_at", CUSTOMER_KEY, PRODUCT_KEY]
RETURNED_COLUMNS = ["order_id", "order_date", "total_amount", "year", "delivery_file",
                    "delivered_at", CUSTOMER_KEY, PRODUCT_KEY]


def customer_keys(dim_customer: DataFrame) -> DataFrame:
    return dim_customer.select("customer_id", F.col(CUSTOMER_KEY).alias("_ck"))


def product_keys(dim_product: DataFrame) -> DataFrame:
    """Products with an active version (one each); the product key is the product_id itself."""
    return (dim_product.filter(F.col("end_date").isNull())
            .select("product_id", F.col("product_id").alias("_pk")))


def attach_keys(lines: DataFrame, dim_customer: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Fill NULL dimension keys from the dimensions; filled keys are kept."""
    with_c = lines.join(customer_keys(dim_customer), "customer_id", "left")
    with_p = with_c.join(product_keys(dim_product), "product_id", "left")
    return with_p.withColumns({
        CUSTOMER_KEY: F.coalesce(F.col(CUSTOMER_KEY), F.col("_ck")).cast("long"),
        PRODUCT_KEY: F.coalesce(F.col(PRODUCT_KEY), F.col("_pk")).cast("long"),
    }).select(*STORED_COLUMNS)


def fact_merge(stored: DataFrame | None, current_batch: DataFrame, dim_customer: DataFrame,
               dim_product: DataFrame) -> DataFrame:
    """Merge a batch of current order lines (silver columns) into the stored fact; fill missing keys.

    ``current_batch`` holds at most one row per (order_id, customer_id,
    product_id); pick it on the raw rows with :func:`current_lines` before
    cleaning, so every job agrees on which delivery of a line is current.
    """
    batch = current_batch.select(*STORED_COLUMNS[:8]).withColumns(
        {CUSTOMER_KEY: F.lit(None).cast("long"), PRODUCT_KEY: F.lit(None).cast("long")})
    if stored is None:
        merged = batch
    else:
        merged = latest_by_key(stored.unionByName(batch), LINE_KEY, LINE_ORDER)
    return attach_keys(merged, dim_customer, dim_product)


def lacks_key() -> Column:
    """Whether a line still waits for its customer or product."""
    return F.col(CUSTOMER_KEY).isNull() | F.col(PRODUCT_KEY).isNull()


def returned_fact(stored: DataFrame) -> DataFrame:
    """The fact as presented: dimension keys instead of business keys."""
    return stored.select(*RETURNED_COLUMNS)
