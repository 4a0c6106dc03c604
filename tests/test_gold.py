"""Dimension and fact loads against closed-form expected-result SQL, plus load laws."""

from __future__ import annotations

import pytest

from strata.plans import gold
from tests.oracle import assert_same

CASES = [
    (gold.scd1_initial_load, gold.SCD1_INITIAL_LOAD_SQL),
    (gold.scd1_second_load, gold.SCD1_SECOND_LOAD_SQL),
    (gold.dim_customer_scd1, gold.DIM_CUSTOMER_SCD1_SQL),
    (gold.scd2_initial_load, gold.SCD2_INITIAL_LOAD_SQL),
    (gold.scd2_second_load, gold.SCD2_SECOND_LOAD_SQL),
    (gold.dim_product_scd2, gold.DIM_PRODUCT_SCD2_SQL),
    (gold.fact_first_load, gold.FACT_FIRST_LOAD_SQL),
    (gold.fact_second_load, gold.FACT_SECOND_LOAD_SQL),
    (gold.fact_orders, gold.FACT_ORDERS_SQL),
    (gold.max_customer_key, gold.MAX_CUSTOMER_KEY_SQL),
    (gold.new_customer_keys, gold.NEW_CUSTOMER_KEYS_SQL),
    (gold.latest_customer_per_key, gold.LATEST_CUSTOMER_PER_KEY_SQL),
    (gold.upsert_customers, gold.UPSERT_CUSTOMERS_SQL),
    (gold.upsert_order_lines, gold.UPSERT_ORDER_LINES_SQL),
    (gold.changed_products, gold.CHANGED_PRODUCTS_SQL),
    (gold.close_changed_versions, gold.CLOSE_CHANGED_VERSIONS_SQL),
    (gold.product_dimension_as_of, gold.PRODUCT_DIMENSION_AS_OF_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, small_dir, job, sql):
    assert_same(job(spark, small_dir), small_dir, sql)


@pytest.mark.parametrize("job,sql", [CASES[2], CASES[5], CASES[8]], ids=["customers", "products", "fact"])
def test_odd_rows(spark, data_root, job, sql):
    odd = f"{data_root}/odd"
    assert_same(job(spark, odd), odd, sql)
