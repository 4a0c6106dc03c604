"""The silver snapshots and exploration queries against their expected-result SQL."""

from __future__ import annotations

import pytest

from strata.plans import explore, silver
from tests.oracle import assert_same

CASES = [
    (silver.silver_customers, silver.SILVER_CUSTOMERS_SQL),
    (silver.silver_orders, silver.SILVER_ORDERS_SQL),
    (silver.silver_products, silver.SILVER_PRODUCTS_SQL),
    (silver.silver_regions, silver.SILVER_REGIONS_SQL),
    (explore.customers_per_domain, explore.CUSTOMERS_PER_DOMAIN_SQL),
    (explore.customers_of_domain, explore.CUSTOMERS_OF_DOMAIN_SQL),
    (explore.order_rankings_per_year, explore.ORDER_RANKINGS_PER_YEAR_SQL),
    (explore.discount_price_sql, explore.DISCOUNT_PRICE_SQL),
    (explore.brand_upper, explore.BRAND_UPPER_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, small_dir, job, sql):
    assert_same(job(spark, small_dir), small_dir, sql) > 0


def test_odd_rows(spark, data_root):
    odd = f"{data_root}/odd"
    assert_same(explore.order_rankings_per_year(spark, odd), odd, explore.ORDER_RANKINGS_PER_YEAR_SQL)
    assert_same(explore.customers_per_domain(spark, odd), odd, explore.CUSTOMERS_PER_DOMAIN_SQL)


def test_preview_rows_come_from_snapshot(spark, small_dir):
    preview = explore.preview_four_customers(spark, small_dir).collect()
    assert len(preview) == 4
    full = silver.clean_customers(spark.read.parquet(f"{small_dir}/customers.parquet")).collect()
    for row in preview:
        assert row in full


def test_brand_upper_unicode(spark, scratch):
    # Made-up brands covering full Unicode case mapping and NULL.
    rows = [(1, "sólvik"), (2, "straße"), (3, None), (4, " acme "), (5, "ACME")]
    spark.createDataFrame(rows, "product_id long, brand string").write.parquet(
        f"{scratch}/products.parquet")
    out = {r.product_id: r.brand_upper for r in explore.brand_upper(spark, scratch).collect()}
    assert out == {1: "SÓLVIK", 2: "STRASSE", 3: None, 4: " ACME ", 5: "ACME"}


def test_order_time_edge_cases(spark):
    from pyspark.sql import functions as F
    from strata.functions.columns import order_time
    # Made-up order dates: valid, padded, with a time, impossible and junk.
    rows = [("2024-02-29",), (" 2024-02-29 ",), ("2024-01-01T10:11:12",), ("2023-02-30",),
            ("junk",), (None,), ("2024-13-01",), ("31/12/2023",), ("",), ("2024-1-01",)]
    got = spark.createDataFrame(rows, "d string").select(
        F.year(order_time("d")).alias("y")).collect()
    assert [r.y for r in got] == [2024, 2024, 2024, None, None, None, None, None, None, None]


def test_email_domain_edge_cases(spark):
    from strata.functions.columns import email_domain, full_name
    # Made-up addresses: normal, no '@', trailing '@', two '@', NULL.
    rows = [("a@x.example", "Ann", "Lee"), ("abc", "Ann", None), ("a@", None, "Lee"),
            ("a@b@c", "A", "B"), (None, "A", "B")]
    got = spark.createDataFrame(rows, "e string, f string, l string").select(
        email_domain("e").alias("d"), full_name("f", "l").alias("n")).collect()
    assert [r.d for r in got] == ["x.example", None, "", "b", None]
    assert [r.n for r in got] == ["Ann Lee", None, None, "A B", "A B"]
