"""Gold layer: the customer and product dimensions and the order fact.

A load takes the silver rows landed up to a cut-off and a ``batch_ts``:

* customers: rows with a NULL customer_id are quarantined; the latest row per
  customer is merged into the type 1 dimension;
* products: rows with a NULL product_id are quarantined; the latest row per
  product (by its change sequence) is merged into the type 2 dimension;
* the fact merges the order rows landed since the previous load, looking up
  keys in the dimensions just written.

Every load writes each table once as a new version and republishes the catalog
table, so a failed load leaves the previous state current and a replay of the
same load gives the same tables. :func:`run_monthly_loads` replays history one
calendar month of landings at a time, as the monthly job would have run.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import timestamp_literal
from strata.functions.udfs import register_discount_function
from strata.operators import fact as fact_ops
from strata.operators import scd
from strata.operators.dedup import (CUSTOMER_KEY, LINE_KEY, PRODUCT_KEY, current_lines, latest_customers,
                                    latest_products)
from strata.operators.keys import assign_surrogate_keys, max_key, max_key_frame
from strata.operators.merge import upsert
from strata.plans import sql_fragments as q
from strata.plans.silver import SilverTables, clean_customers, clean_orders, clean_products
from strata.session import configure, fresh_work_dir, intermediate_tables, release_shuffles, stored, together
from strata.sources.landing import CUSTOMERS, PRODUCTS, Sources
from strata.sources.store import TableStore, matching

GOLD_DATABASE = "gold"
DIM_CUSTOMER, DIM_PRODUCT, FACT_ORDERS = "dim_customer", "dim_product", "fact_orders"
CUSTOMER_SURROGATE = "DimCustomerKey"
# How many rows of each delivery the fact has merged.
MERGED_DELIVERIES, DELIVERY = "merged_deliveries", ["delivery_file", "delivered_at"]
# Columns whose change opens a new product version.
PRODUCT_TRACKED = ["product_name", "category", "brand", "price", "discount_price"]
# When the first two monthly loads ended.
FIRST_LOADS = dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 1)


@dataclass
class LoadResult:
    """Tables after one load, read back from their committed versions."""
    batch_ts: dt.datetime
    dim_customer: DataFrame | None = None
    dim_product: DataFrame | None = None
    fact: DataFrame | None = None
    quarantined: dict[str, DataFrame] = field(default_factory=dict)


def customer_source(bronze_customers: DataFrame) -> DataFrame:
    """Latest bronze row per non-NULL customer, in silver columns.

    The winner is picked on the bronze row, whose name parts break ties that
    the silver full name cannot.
    """
    return clean_customers(latest_customers(bronze_customers))


def product_source(silver_products: DataFrame) -> DataFrame:
    """Latest silver row per non-NULL product, by (updated_at, delivered_at, delivery_file, ...)."""
    return latest_products(silver_products)


def quarantine_null_keys(store: TableStore, df: DataFrame, key: str, dataset: str) -> DataFrame:
    """Write rows with a NULL ``key`` to the dataset's quarantine folder; return the rest."""
    rule = f"{key}_not_null"
    bad = df.filter(F.col(key).isNull()).withColumn("failed_rules", F.array(F.lit(rule)))
    store.overwrite(bad, f"quarantine_{dataset}", register=False)
    return df.filter(F.col(key).isNotNull())


class GoldLoader:
    """Runs dimension and fact loads against one table store.

    The loads take rows as landed and clean them. With ``from_silver`` they take rows of the silver tables.
    """

    def __init__(self, spark: SparkSession, store: TableStore, publish: bool = True, from_silver: bool = False):
        self.spark = configure(spark)
        self.from_silver = from_silver
        self.store = store
        self.publish = publish
        self.discount_fn = register_discount_function(spark)
        self._pending_quarantine: dict[str, tuple[DataFrame, str]] = {}

    def publish_all(self) -> None:
        """Write the latest quarantine sets.

        A replay of many loads defers them to its end: each load's set contains the previous one.
        """
        for dataset, (df, key) in self._pending_quarantine.items():
            quarantine_null_keys(self.store, df, key, dataset)
        self._pending_quarantine.clear()

    def _quarantine(self, df: DataFrame, key: str, dataset: str) -> DataFrame:
        if self.publish:
            return quarantine_null_keys(self.store, df, key, dataset)
        self._pending_quarantine[dataset] = (df, key)
        return df.filter(F.col(key).isNotNull())

    def load_customers(self, customers: DataFrame, batch_ts) -> DataFrame:
        kept = self._quarantine(customers, "customer_id", CUSTOMERS)
        source = latest_customers(kept).drop("first_name", "last_name") if self.from_silver else customer_source(kept)
        dim = scd.scd1_merge(self.store.read(DIM_CUSTOMER), source, CUSTOMER_KEY,
                             CUSTOMER_SURROGATE, batch_ts)
        return self.store.commit(dim, DIM_CUSTOMER)

    def load_products(self, products: DataFrame, batch_ts) -> DataFrame:
        silver = products if self.from_silver else clean_products(products, self.discount_fn)
        kept = self._quarantine(silver, "product_id", PRODUCTS)
        source = product_source(kept)
        dim = scd.scd2_merge(self.store.read(DIM_PRODUCT), source, PRODUCT_KEY,
                             PRODUCT_TRACKED, batch_ts)
        return self.store.commit(dim, DIM_PRODUCT)

    def load_fact(self, lines_batch: DataFrame) -> DataFrame:
        """Merge a batch of landed order rows into the fact.

        Lines without one of their dimension keys are kept apart, so each load can fill them without
        rewriting the others.
        """
        dim_c, dim_p = self.store.read(DIM_CUSTOMER), self.store.read(DIM_PRODUCT)
        if dim_c is None or dim_p is None:
            raise RuntimeError("load the dimensions before the fact")
        current = current_lines(lines_batch)
        batch = stored(current if self.from_silver else clean_orders(current), "batch")
        return self.store.merge_by_key(batch, FACT_ORDERS, LINE_KEY,
                                       lambda old, new: fact_ops.fact_merge(old, new, dim_c, dim_p),
                                       waiting=fact_ops.lacks_key())

    def load_new_deliveries(self, lines: DataFrame) -> DataFrame:
        """Merge those deliveries of a whole snapshot of order rows that the fact has not merged yet.

        A delivery that has more rows than before is merged again as a whole. If a load ends before its
        deliveries are noted, the next one repeats them; neither changes rows that were merged before.
        """
        merged = self.store.read(MERGED_DELIVERIES) if self.store.read(FACT_ORDERS) is not None else None
        landed = stored(lines.groupBy(*DELIVERY).agg(F.count(F.lit(1)).alias("rows")), "deliveries")
        if merged is not None:
            lines = matching(lines, landed.subtract(merged), DELIVERY, "left_semi")
        fact = self.load_fact(lines)
        self.store.commit(landed, MERGED_DELIVERIES)
        return fact

    def load(self, customers: DataFrame | None, products: DataFrame | None,
             lines_batch: DataFrame | None, batch_ts, snapshot: bool = False) -> LoadResult:
        """One load: dimensions first, then the fact.

        With ``snapshot`` the order rows are all that ever landed, of which the fact merges the new ones.
        """
        result = LoadResult(batch_ts=batch_ts)
        with intermediate_tables(self.spark):
            result.dim_customer, result.dim_product = together([
                lambda: None if customers is None else self.load_customers(customers, batch_ts),
                lambda: None if products is None else self.load_products(products, batch_ts)])
            if lines_batch is not None:
                result.fact = self.load_new_deliveries(lines_batch) if snapshot else self.load_fact(lines_batch)
        return result


def month_cutoffs(df: DataFrame, col: str = "delivered_at", limit: int | None = None) -> list[dt.datetime]:
    """First instants of the months after each landing month, from the first to the last landing.

    Only the earliest and latest landing reach the driver.
    """
    lo, hi = df.agg(F.min(col), F.max(col)).first()
    if lo is None:
        return []
    cuts, y, m = [], lo.year, lo.month
    while True:
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
        cuts.append(dt.datetime(y, m, 1))
        if (y, m) > (hi.year, hi.month) or (limit and len(cuts) >= limit):
            break
    return cuts[:limit] if limit else cuts


def run_monthly_loads(spark: SparkSession, sources: Sources | SilverTables, store: TableStore,
                      cutoffs: list[dt.datetime], customers: bool = True, products: bool = True,
                      fact: bool = True, from_silver: bool = False) -> LoadResult:
    """Replay loads at each cut-off: rows landed before it, ``batch_ts`` equal to it.

    Dimensions read everything landed so far; the fact merges only the order
    rows landed since the previous cut-off, which gives the same fact as
    merging the whole snapshot each time. With ``from_silver``, ``sources`` are silver tables.
    """
    loader = GoldLoader(spark, store, publish=False, from_silver=from_silver)
    result = LoadResult(batch_ts=None)
    prev = None
    for cut in cutoffs:
        landed = F.col("delivered_at") < _ntz(cut)
        since = landed if prev is None else landed & (F.col("delivered_at") >= _ntz(prev))
        result = loader.load(sources.customers.filter(landed) if customers or fact else None,
                             sources.products.filter(landed) if products or fact else None,
                             sources.order_lines.filter(since) if fact else None, cut)
        # Only the last load's tables are returned.
        store.drop_replaced()
        release_shuffles(spark)
        prev = cut
    loader.publish_all()
    return result


def _ntz(value: dt.datetime):
    return timestamp_literal(value, "timestamp_ntz")


def _gold_store(spark: SparkSession) -> TableStore:
    return TableStore(spark, fresh_work_dir(spark, "gold"), GOLD_DATABASE)


def _loads(spark: SparkSession, source_dir: str, n: int | None, customers=True, products=True,
           fact=True) -> LoadResult:
    configure(spark)
    sources = Sources(spark, source_dir)
    cuts = month_cutoffs(sources.order_lines if fact else
                         (sources.customers if customers else sources.products), limit=n)
    # Without any landing there is still one load, which creates empty tables.
    return run_monthly_loads(spark, sources, _gold_store(spark), cuts or [dt.datetime(1970, 2, 1)],
                             customers, products, fact)


# -- jobs over a source folder -----------------------------------------------------------

def scd1_initial_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """First load of the customer dimension (first landing month)."""
    return _loads(spark, source_dir, 1, products=False, fact=False).dim_customer


def scd1_second_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension after the first two monthly loads."""
    return _loads(spark, source_dir, 2, products=False, fact=False).dim_customer


def dim_customer_scd1(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension after every monthly load."""
    return _loads(spark, source_dir, None, products=False, fact=False).dim_customer


def scd2_initial_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """First load of the product dimension (first landing month)."""
    return _loads(spark, source_dir, 1, customers=False, fact=False).dim_product


def scd2_second_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product dimension after the first two monthly loads."""
    return _loads(spark, source_dir, 2, customers=False, fact=False).dim_product


def dim_product_scd2(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product dimension after every monthly load."""
    return _loads(spark, source_dir, None, customers=False, fact=False).dim_product


def fact_first_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order fact after the first monthly load."""
    return fact_ops.returned_fact(_loads(spark, source_dir, 1).fact)


def fact_second_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order fact after the first two monthly loads."""
    return fact_ops.returned_fact(_loads(spark, source_dir, 2).fact)


def fact_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order fact after every monthly load."""
    return fact_ops.returned_fact(_loads(spark, source_dir, None).fact)


def max_customer_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """The highest key the customer dimension issued in its first load; 0 when empty."""
    return max_key_frame(scd1_initial_load(spark, source_dir), CUSTOMER_SURROGATE)


def new_customer_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys the second load issues to customers first landed in the second month."""
    configure(spark)
    sources = Sources(spark, source_dir)
    first, second = FIRST_LOADS
    store = _gold_store(spark)
    loader = GoldLoader(spark, store)
    dim = loader.load_customers(sources.customers.filter(F.col("delivered_at") < _ntz(first)),
                                first)
    landed = sources.customers.filter(F.col("delivered_at") < _ntz(second))
    new = (customer_source(landed.filter(F.col("customer_id").isNotNull()))
           .join(dim.select("customer_id"), "customer_id", "left_anti"))
    keyed = assign_surrogate_keys(new.select("customer_id"), CUSTOMER_SURROGATE, ["customer_id"],
                                  start_after=max_key(dim, CUSTOMER_SURROGATE))
    return keyed.select("customer_id", CUSTOMER_SURROGATE)


def latest_customer_per_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per customer: the latest delivery wins; NULL ids dropped."""
    configure(spark)
    return latest_customers(Sources(spark, source_dir).customers)


def _products_until(sources: Sources, cut: dt.datetime) -> DataFrame:
    return sources.products.filter(F.col("delivered_at") < _ntz(cut))


def changed_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products whose latest row to the second month differs from the first load's active version."""
    configure(spark)
    sources = Sources(spark, source_dir)
    first, second = FIRST_LOADS
    loader = GoldLoader(spark, _gold_store(spark))
    dim = loader.load_products(_products_until(sources, first), first)
    incoming = product_source(clean_products(_products_until(sources, second), loader.discount_fn))
    return scd.changed_members(dim, incoming, PRODUCT_KEY, PRODUCT_TRACKED).select(
        "product_id", "product_name", "category", "brand", "price", "discount_price")


def close_changed_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first product load with changed active versions closed at the second cut-off."""
    configure(spark)
    sources = Sources(spark, source_dir)
    first, second = FIRST_LOADS
    loader = GoldLoader(spark, _gold_store(spark))
    dim = loader.load_products(_products_until(sources, first), first)
    incoming = product_source(clean_products(_products_until(sources, second), loader.discount_fn))
    return scd.close_changed(dim, incoming, PRODUCT_KEY, PRODUCT_TRACKED, second)


# The instant the product dimension is viewed at.
AS_OF_INSTANT = dt.datetime(2024, 7, 1)


def product_dimension_as_of(spark: SparkSession, source_dir: str,
                            instant: dt.datetime = AS_OF_INSTANT) -> DataFrame:
    """The final product dimension as it stood at ``instant``."""
    return scd.as_of(dim_product_scd2(spark, source_dir), instant).select(
        "product_id", "product_name", "category", "brand", "price", "discount_price", "start_date")


def upsert_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest customers of the first half-year upserted with those of the second half."""
    configure(spark)
    customers = Sources(spark, source_dir).customers
    mid = dt.datetime(2024, 7, 1)
    target = latest_customers(customers.filter(F.col("delivered_at") < _ntz(mid)))
    source = latest_customers(customers.filter(F.col("delivered_at") >= _ntz(mid)))
    return upsert(target, source, CUSTOMER_KEY)


def upsert_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current lines of the first half-year upserted, NULL-safely, with those of the second half."""
    configure(spark)
    lines = Sources(spark, source_dir).order_lines
    mid = dt.datetime(2024, 7, 1)
    target = current_lines(lines.filter(F.col("delivered_at") < _ntz(mid)))
    source = current_lines(lines.filter(F.col("delivered_at") >= _ntz(mid)))
    return upsert(target, source, LINE_KEY, null_safe=True)


# -- DuckDB statements of the expected results -----------------------------------------------------------
# Closed forms of the loads: a customer's key follows (first landing month, customer_id); a
# product's versions are its per-load latest rows with unchanged tracked values collapsed; the
# fact is the current lines landed before the last cut-off with keys of members landed by then.

def dim_customer_sql(n: int | None, table: str = "customers") -> str:
    return f"""
WITH {q.monthly_loads(table, n)},
cut AS (SELECT max(c) AS c FROM loads),
landed AS (SELECT customers.* FROM customers, cut
           WHERE delivered_at < cut.c AND customer_id IS NOT NULL),
{q.latest_customers("landed")},
firsts AS (SELECT customer_id, min(delivered_at) AS f FROM landed GROUP BY customer_id),
keys AS (SELECT customer_id,
                row_number() OVER (ORDER BY date_trunc('month', f), customer_id) AS k,
                CAST(date_trunc('month', f) AS TIMESTAMP) + INTERVAL 1 MONTH AS created
         FROM firsts)
SELECT l.customer_id, l.email, l.region_id, l.delivery_file, l.delivered_at,
       {q.email_domain("l.email")} AS domains, l.first_name || ' ' || l.last_name AS full_name,
       CAST(k.k AS BIGINT) AS DimCustomerKey, k.created AS create_date, cut.c AS update_date
FROM latest_customers l JOIN keys k USING (customer_id), cut"""


def product_versions_sql(n: int | None, table: str = "products") -> str:
    return f"""
WITH {q.monthly_loads(table, n)},
per_load AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT p.*, loads.i, loads.c, row_number() OVER (
      PARTITION BY loads.i, p.product_id
      ORDER BY updated_at DESC NULLS LAST, delivered_at DESC NULLS LAST,
               delivery_file DESC NULLS LAST, price DESC NULLS LAST,
               product_name DESC NULLS LAST, brand DESC NULLS LAST,
               category DESC NULLS LAST, description DESC NULLS LAST,
               _rescued_data DESC NULLS LAST) AS _rn
    FROM products p JOIN loads ON p.delivered_at < loads.c
    WHERE p.product_id IS NOT NULL) WHERE _rn = 1),
flagged AS (
  SELECT *, price * 0.90::DOUBLE AS discount_price,
    lag(i) OVER w IS NULL OR
    (lag(product_name) OVER w IS DISTINCT FROM product_name OR
     lag(category) OVER w IS DISTINCT FROM category OR
     lag(brand) OVER w IS DISTINCT FROM brand OR
     lag(price) OVER w IS DISTINCT FROM price) AS opens
  FROM per_load WINDOW w AS (PARTITION BY product_id ORDER BY i)),
versions AS (SELECT * FROM flagged WHERE opens)
SELECT product_id, product_name, category, brand, price, description, updated_at,
       delivery_file, delivered_at, discount_price, c AS load_ts, c AS start_date,
       lead(c) OVER (PARTITION BY product_id ORDER BY i) AS end_date
FROM versions"""


def fact_sql(n: int | None) -> str:
    return f"""
WITH {q.monthly_loads("order_lines", n)},
cut AS (SELECT max(c) AS c FROM loads),
landed AS (SELECT order_lines.* FROM order_lines, cut WHERE delivered_at < cut.c),
{q.current_lines("landed")},
cust AS (SELECT customer_id, min(delivered_at) AS f FROM customers, cut
         WHERE customer_id IS NOT NULL AND delivered_at < cut.c GROUP BY customer_id),
ckeys AS (SELECT customer_id,
                 row_number() OVER (ORDER BY date_trunc('month', f), customer_id) AS k FROM cust),
prods AS (SELECT DISTINCT product_id FROM products, cut
          WHERE product_id IS NOT NULL AND delivered_at < cut.c)
SELECT l.order_id, {q.order_time("l.order_date")} AS order_date, l.total_amount,
       CAST(year({q.order_time("l.order_date")}) AS INTEGER) AS year, l.delivery_file,
       l.delivered_at, CAST(ck.k AS BIGINT) AS DimCustomerKey, p.product_id AS DimProductKey
FROM current_lines l
LEFT JOIN ckeys ck ON l.customer_id = ck.customer_id
LEFT JOIN prods p ON l.product_id = p.product_id"""


SCD1_INITIAL_LOAD_SQL = dim_customer_sql(1)
SCD1_SECOND_LOAD_SQL = dim_customer_sql(2)
DIM_CUSTOMER_SCD1_SQL = dim_customer_sql(None)
SCD2_INITIAL_LOAD_SQL = product_versions_sql(1)
SCD2_SECOND_LOAD_SQL = product_versions_sql(2)
DIM_PRODUCT_SCD2_SQL = product_versions_sql(None)
FACT_FIRST_LOAD_SQL = fact_sql(1)
FACT_SECOND_LOAD_SQL = fact_sql(2)
FACT_ORDERS_SQL = fact_sql(None)

MAX_CUSTOMER_KEY_SQL = f"""
SELECT CAST(coalesce(max(DimCustomerKey), 0) AS BIGINT) AS max_key
FROM ({dim_customer_sql(1)})"""

NEW_CUSTOMER_KEYS_SQL = f"""
WITH first_load AS ({dim_customer_sql(1)}),
second_load AS ({dim_customer_sql(2)})
SELECT customer_id, DimCustomerKey FROM second_load
WHERE customer_id NOT IN (SELECT customer_id FROM first_load)"""

LATEST_CUSTOMER_PER_KEY_SQL = f"""
WITH {q.latest_customers()}
SELECT * FROM latest_customers"""

UPSERT_CUSTOMERS_SQL = LATEST_CUSTOMER_PER_KEY_SQL

UPSERT_ORDER_LINES_SQL = f"""
WITH {q.current_lines()}
SELECT * FROM current_lines"""

CHANGED_PRODUCTS_SQL = f"""
WITH first_load AS ({product_versions_sql(1)}),
second AS ({product_versions_sql(2)}),
incoming AS (SELECT * FROM second WHERE end_date IS NULL)
SELECT i.product_id, i.product_name, i.category, i.brand, i.price, i.discount_price
FROM incoming i JOIN first_load f USING (product_id)
WHERE f.product_name IS DISTINCT FROM i.product_name OR f.category IS DISTINCT FROM i.category
   OR f.brand IS DISTINCT FROM i.brand OR f.price IS DISTINCT FROM i.price"""

CLOSE_CHANGED_VERSIONS_SQL = f"""
WITH first_load AS ({product_versions_sql(1)}),
second AS ({product_versions_sql(2)})
SELECT f.* REPLACE (CASE WHEN s.product_id IS NOT NULL THEN s.start_date END AS end_date)
FROM first_load f
LEFT JOIN (SELECT product_id, start_date FROM second
           WHERE start_date > (SELECT min(start_date) FROM second)) s USING (product_id)"""

PRODUCT_DIMENSION_AS_OF_SQL = f"""
SELECT product_id, product_name, category, brand, price, discount_price, start_date
FROM ({product_versions_sql(None)})
WHERE start_date <= TIMESTAMP '2024-07-01 00:00:00'
  AND (end_date IS NULL OR end_date > TIMESTAMP '2024-07-01 00:00:00')"""
