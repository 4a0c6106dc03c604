"""Keep one row per business key.

The winner per key is picked with ``max(struct(ordering..., rest...))`` in a
grouped aggregation rather than a ``row_number`` window. The aggregation is
partial on the map side, so a key that holds a large share of the rows (the
guest-checkout account) is collapsed before the shuffle instead of landing in
one task. Struct comparison puts NULL below any value, which is the "NULL
lowest" rule the jobs need, and carrying every remaining column in the struct
makes the winner deterministic even among rows tied on the ordering.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Latest customer row: later landing wins, then the greatest email, last and first name, region.
CUSTOMER_KEY = ["customer_id"]
CUSTOMER_ORDER = ["delivered_at", "delivery_file", "email", "last_name", "first_name", "region_id"]
# Latest product row: the change sequence first, then the landing, then the greatest values.
PRODUCT_KEY = ["product_id"]
PRODUCT_ORDER = ["updated_at", "delivered_at", "delivery_file", "price", "product_name", "brand",
                 "category"]
# Current order line: one per (order, customer, product), NULL matching NULL; latest landing wins.
LINE_KEY = ["order_id", "customer_id", "product_id"]
LINE_ORDER = ["delivered_at", "delivery_file", "total_amount"]


def latest_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  drop_null_keys: bool = False) -> DataFrame:
    """One row per ``keys`` value: the row with the greatest ``order`` tuple.

    NULL sorts lowest in every ordering column. NULL keys form their own group
    (NULL matches NULL) unless ``drop_null_keys`` removes them first. Columns
    keep their names, types and order.
    """
    keys, order = list(keys), list(order)
    if drop_null_keys:
        cond = F.lit(True)
        for k in keys:
            cond = cond & F.col(k).isNotNull()
        df = df.filter(cond)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])
    winner = df.groupBy(*keys).agg(F.max(packed).alias("_latest"))
    return winner.select(*[F.col(c) if c in keys else F.col(f"_latest.{c}").alias(c)
                           for c in df.columns])


def latest_customers(customers: DataFrame) -> DataFrame:
    """Latest row per non-NULL customer_id."""
    return latest_by_key(customers, CUSTOMER_KEY, CUSTOMER_ORDER, drop_null_keys=True)


def latest_products(products: DataFrame) -> DataFrame:
    """Latest row per non-NULL product_id, ordered by the change sequence."""
    return latest_by_key(products, PRODUCT_KEY, PRODUCT_ORDER, drop_null_keys=True)


def current_lines(lines: DataFrame) -> DataFrame:
    """Order lines reduced to one row per (order_id, customer_id, product_id).

    Re-deliveries with a corrected amount replace earlier ones: the greatest
    (delivered_at, delivery_file, total_amount) wins, NULL amount lowest.
    """
    return latest_by_key(lines, LINE_KEY, LINE_ORDER)


def row_multiplicity(df: DataFrame, count_col: str = "copies") -> DataFrame:
    """Distinct rows (NULL equal to NULL) with how often each occurs."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_col))
