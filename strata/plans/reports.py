"""Data-quality and landing reports: rule failures, orphans, late arrivals, copies and lag."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.columns import order_time
from strata.operators.dedup import current_lines, row_multiplicity
from strata.operators.quality import (conform, failure_counts, load_rules, split_by_rules,
                                      tag_failed_rules)
from strata.plans import silver
from strata.plans import sql_fragments as q
from strata.session import configure, fresh_work_dir
from strata.sources.landing import (CUSTOMERS, ORDER_LINES, ORDER_SCHEMA, PRODUCTS, Sources)
from strata.sources.store import TableStore


def _src(spark: SparkSession, source_dir: str) -> Sources:
    configure(spark)
    return Sources(spark, source_dir)


def product_quality_tags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every product row with the names of the load rules it fails."""
    return tag_failed_rules(_src(spark, source_dir).products, load_rules()[PRODUCTS])


def quarantine(spark: SparkSession, sources: Sources, store: TableStore) -> tuple[DataFrame, dict]:
    """Write each dataset's failing rows to its quarantine folder; return counts and passing rows."""
    rules = load_rules()
    counts, passing = None, {}
    for dataset in (CUSTOMERS, PRODUCTS, ORDER_LINES):
        good, bad = split_by_rules(sources.read(dataset), rules[dataset])
        written = store.overwrite(bad, f"quarantine/{dataset}", register=False)
        c = failure_counts(written, dataset, list(rules[dataset]))
        counts = c if counts is None else counts.unionByName(c)
        passing[dataset] = good
    return counts, passing


def quarantine_bad_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Set aside rows failing a load rule and count failures per dataset and rule; the others go to silver."""
    s = _src(spark, source_dir)
    counts, passing = quarantine(spark, s, TableStore(spark, fresh_work_dir(spark, "quarantine")))
    silver.build_silver_customers(spark, passing[CUSTOMERS])
    silver.build_silver_products(spark, passing[PRODUCTS])
    silver.build_silver_orders(spark, passing[ORDER_LINES])
    return counts


def enforce_order_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conform the landed order lines to the declared order schema."""
    return conform(_src(spark, source_dir).order_lines, ORDER_SCHEMA)


def landing_lag(order_lines: DataFrame) -> DataFrame:
    t = order_time("order_date")
    landed = F.col("delivered_at").cast("timestamp")
    lag = (F.unix_micros(landed) - F.unix_micros(t)) / F.lit(86_400_000_000.0)
    rows = order_lines.select(F.trunc(F.to_date("delivered_at"), "month").alias("landing_month"),
                              lag.alias("lag_days"))
    return rows.groupBy("landing_month").agg(
        F.count(F.lit(1)).alias("lines"), F.count("lag_days").alias("dated_lines"),
        F.avg("lag_days").alias("avg_lag_days"), F.max("lag_days").alias("max_lag_days"),
        F.count(F.when(F.col("lag_days") > 30, True)).alias("late_lines"))


def delivery_lag_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """How late order lines land relative to their order time, per landing month."""
    return landing_lag(_src(spark, source_dir).order_lines)


def orphans(lines: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    known_c = customers.filter(F.col("customer_id").isNotNull()).select("customer_id").distinct() \
        .withColumn("_c", F.lit(True))
    known_p = products.filter(F.col("product_id").isNotNull()).select("product_id").distinct() \
        .withColumn("_p", F.lit(True))
    flagged = lines.join(known_c, "customer_id", "left").join(known_p, "product_id", "left")
    out = flagged.select("order_id", "customer_id", "product_id", "delivered_at",
                         F.col("_c").isNull().alias("missing_customer"),
                         F.col("_p").isNull().alias("missing_product"))
    return out.filter(F.col("missing_customer") | F.col("missing_product"))


def orphan_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current order lines whose customer or product never landed."""
    s = _src(spark, source_dir)
    return orphans(current_lines(s.order_lines.drop("_rescued_data")), s.customers, s.products)


def landed_before_customer(lines: DataFrame, customers: DataFrame) -> DataFrame:
    firsts = (customers.filter(F.col("customer_id").isNotNull()).groupBy("customer_id")
              .agg(F.min("delivered_at").alias("customer_first_landed")))
    joined = lines.filter(F.col("customer_id").isNotNull()).join(firsts, ["customer_id"],
                         how="inner")
    return joined.filter(F.col("customer_first_landed") > F.col("delivered_at")).select(
        "order_id", "customer_id", "product_id", F.col("delivered_at").alias("line_landed"),
        "customer_first_landed")


def late_arriving_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current order lines that landed before their customer was first delivered."""
    s = _src(spark, source_dir)
    return landed_before_customer(current_lines(s.order_lines.drop("_rescued_data")), s.customers)


def copies_per_file(df: DataFrame, dataset: str) -> DataFrame:
    """Rows, distinct rows (all columns, NULL equal to NULL) and copies per landing file."""
    distinct = row_multiplicity(df, "_copies")
    return distinct.groupBy("delivery_file").agg(
        F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    ).select(F.lit(dataset).alias("dataset"), "delivery_file", "rows", "distinct_rows",
             (F.col("rows") - F.col("distinct_rows")).alias("copies"))


def duplicate_delivery_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per dataset and landing file, how many rows are exact copies of another row."""
    s = _src(spark, source_dir)
    out = None
    for name in (ORDER_LINES, CUSTOMERS, PRODUCTS):
        part = copies_per_file(s.read(name), name)
        out = part if out is None else out.unionByName(part)
    return out


# -- DuckDB statements of the expected results -----------------------------------------------------------

def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def delivery_health(datasets: Mapping[str, DataFrame], usual_days: int = 28) -> DataFrame:
    """Rows and files landed per dataset and calendar day, beside the median of the days before.

    Days without a delivery count as 0 from the dataset's first to its last landing day.
    """
    landed = _union([
        rows.groupBy(F.to_date("delivered_at").alias("day"), "delivery_file").agg(F.count(F.lit(1)).alias("rows"))
        .groupBy("day").agg(F.sum("rows").alias("rows"), F.count("delivery_file").alias("files"))
        .select(F.lit(name).alias("dataset"), "day", "rows", "files") for name, rows in datasets.items()])
    days = landed.groupBy("dataset").agg(F.explode(F.sequence(F.min("day"), F.max("day"))).alias("day"))
    before = Window.partitionBy("dataset").orderBy("day").rowsBetween(-usual_days, -1)
    return (days.join(landed, ["dataset", "day"], "left").na.fill(0, ["rows", "files"])
            .withColumn("usual_rows", F.percentile("rows", F.lit(0.5)).over(before))
            .withColumn("ratio", F.when(F.col("usual_rows") != 0, F.col("rows") / F.col("usual_rows"))))


def delivery_health_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each day's deliveries of the three datasets with the four weeks before."""
    s = _src(spark, source_dir)
    return delivery_health({name: s.read(name) for name in (CUSTOMERS, PRODUCTS, ORDER_LINES)})


def rescued_fields(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """The fields that landed outside each dataset's schema, with their rows, values and landing times.

    Each dataset's rows are first reduced to a row for each field and value, so a field that most rows
    carry is counted where the rows are read.
    """
    values = _union([
        rows.select(F.explode(F.from_json("_rescued_data", "map<string,string>")).alias("field", "value"), "delivered_at")
        .filter("value is not null").groupBy("field", "value").agg(
            F.count(F.lit(1)).alias("rows"), F.min("delivered_at").alias("first_landed"),
            F.max("delivered_at").alias("last_landed"))
        .select(F.lit(name).alias("dataset"), "*", F.col("field").isin(rows.columns).alias("known_column"))
        for name, rows in datasets.items()])
    return values.groupBy("dataset", "field").agg(
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("distinct_values"), F.min("first_landed").alias("first_landed"),
        F.max("last_landed").alias("last_landed"), F.first("known_column").alias("known_column"))


def rescued_field_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the fields that arrive outside the agreed schemas, to decide which to adopt."""
    s = _src(spark, source_dir)
    return rescued_fields({name: s.read(name) for name in (CUSTOMERS, PRODUCTS, ORDER_LINES)})


PRODUCT_QUALITY_TAGS_SQL = """
SELECT *, list_filter([CASE WHEN product_id IS NULL THEN 'product_id_not_null' END,
                       CASE WHEN product_name IS NULL THEN 'product_name_not_null' END],
                      lambda x: x IS NOT NULL) AS failed_rules
FROM products"""

QUARANTINE_BAD_ROWS_SQL = f"""
SELECT 'customers' AS dataset, 'customer_id_not_null' AS rule,
       count(*) FILTER (WHERE customer_id IS NULL) AS failed_rows FROM customers
UNION ALL
SELECT 'products', 'product_id_not_null', count(*) FILTER (WHERE product_id IS NULL) FROM products
UNION ALL
SELECT 'products', 'product_name_not_null', count(*) FILTER (WHERE product_name IS NULL)
FROM products
UNION ALL
SELECT 'order_lines', 'order_date_parses',
       count(*) FILTER (WHERE ({q.order_time()}) IS NULL) FROM order_lines"""

ENFORCE_ORDER_SCHEMA_SQL = """
SELECT order_id, customer_id, product_id, order_date, total_amount FROM order_lines"""

DELIVERY_LAG_BY_MONTH_SQL = f"""
WITH l AS (
  SELECT CAST(date_trunc('month', delivered_at) AS DATE) AS landing_month,
         epoch(delivered_at - ({q.order_time()})) / 86400.0 AS lag_days
  FROM order_lines)
SELECT landing_month, count(*) AS lines, count(lag_days) AS dated_lines,
       avg(lag_days) AS avg_lag_days, max(lag_days) AS max_lag_days,
       count(*) FILTER (WHERE lag_days > 30) AS late_lines
FROM l GROUP BY landing_month"""

ORPHAN_ORDER_LINES_SQL = f"""
WITH {q.current_lines()}
SELECT order_id, customer_id, product_id, delivered_at,
       customer_id IS NULL OR customer_id NOT IN
         (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL) AS missing_customer,
       product_id IS NULL OR product_id NOT IN
         (SELECT product_id FROM products WHERE product_id IS NOT NULL) AS missing_product
FROM current_lines
WHERE customer_id IS NULL OR product_id IS NULL
   OR customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
   OR product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)"""

LATE_ARRIVING_CUSTOMERS_SQL = f"""
WITH {q.current_lines()},
f AS (SELECT customer_id, min(delivered_at) AS first FROM customers
      WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT l.order_id, l.customer_id, l.product_id, l.delivered_at AS line_landed,
       f.first AS customer_first_landed
FROM current_lines l JOIN f USING (customer_id) WHERE f.first > l.delivered_at"""

DUPLICATE_DELIVERY_REPORT_SQL = """
WITH o AS (SELECT delivery_file, count(*) AS c FROM order_lines GROUP BY ALL),
     d AS (SELECT 'order_lines' AS dataset, delivery_file, count(*) AS rows FROM order_lines
           GROUP BY delivery_file
           UNION ALL SELECT 'customers', delivery_file, count(*) FROM customers GROUP BY 2
           UNION ALL SELECT 'products', delivery_file, count(*) FROM products GROUP BY 2),
     x AS (SELECT 'order_lines' AS dataset, delivery_file, count(*) AS distinct_rows
           FROM (SELECT DISTINCT * FROM order_lines) GROUP BY delivery_file
           UNION ALL SELECT 'customers', delivery_file, count(*)
           FROM (SELECT DISTINCT * FROM customers) GROUP BY 2
           UNION ALL SELECT 'products', delivery_file, count(*)
           FROM (SELECT DISTINCT * FROM products) GROUP BY 2)
SELECT dataset, delivery_file, rows, distinct_rows, rows - distinct_rows AS copies
FROM d JOIN x USING (dataset, delivery_file)"""

_ALL_DELIVERIES = """
  SELECT 'customers' AS dataset, delivered_at, delivery_file, _rescued_data FROM customers
  UNION ALL SELECT 'products', delivered_at, delivery_file, _rescued_data FROM products
  UNION ALL SELECT 'order_lines', delivered_at, delivery_file, _rescued_data FROM order_lines"""

DELIVERY_HEALTH_BY_DAY_SQL = f"""
WITH landed AS (SELECT dataset, CAST(delivered_at AS DATE) AS day, count(*) AS rows,
                       count(DISTINCT delivery_file) AS files
                FROM ({_ALL_DELIVERIES}) GROUP BY 1, 2),
days AS (SELECT dataset, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day
         FROM landed GROUP BY dataset),
filled AS (SELECT dataset, day, coalesce(rows, 0) AS rows, coalesce(files, 0) AS files
           FROM days LEFT JOIN landed USING (dataset, day)),
usual AS (SELECT *, median(rows) OVER (PARTITION BY dataset ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
                      AS usual_rows FROM filled)
SELECT *, CASE WHEN usual_rows <> 0 THEN rows / usual_rows END AS ratio FROM usual"""

RESCUED_FIELD_REPORT_SQL = f"""
SELECT dataset, key AS field, count(*) AS rows, count(DISTINCT value ->> '$') AS distinct_values,
       min(delivered_at) AS first_landed, max(delivered_at) AS last_landed,
       (dataset, key) IN (SELECT (table_name, column_name) FROM information_schema.columns) AS known_column
FROM ({_ALL_DELIVERIES}) AS d, json_each(d._rescued_data)
WHERE json_type(d._rescued_data) = 'OBJECT' AND value ->> '$' IS NOT NULL
GROUP BY ALL"""
