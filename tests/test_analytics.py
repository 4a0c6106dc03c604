"""Analytics and report jobs against their expected-result SQL, plus approximation bounds."""

from __future__ import annotations

import pytest

from strata.plans import analytics as a
from strata.plans import reports as r
from tests.oracle import assert_same

CASES = [
    (a.revenue_by_year, a.REVENUE_BY_YEAR_SQL),
    (a.revenue_by_region_year, a.REVENUE_BY_REGION_YEAR_SQL),
    (a.revenue_by_category_month, a.REVENUE_BY_CATEGORY_MONTH_SQL),
    (a.yoy_category_growth, a.YOY_CATEGORY_GROWTH_SQL),
    (a.top_customers_per_year, a.TOP_CUSTOMERS_PER_YEAR_SQL),
    (a.top_products_per_category, a.TOP_PRODUCTS_PER_CATEGORY_SQL),
    (a.customer_lifetime_summary, a.CUSTOMER_LIFETIME_SUMMARY_SQL),
    (a.monthly_cohort_retention, a.MONTHLY_COHORT_RETENTION_SQL),
    (a.running_spend_per_customer, a.RUNNING_SPEND_PER_CUSTOMER_SQL),
    (a.rfm_scores, a.RFM_SCORES_SQL),
    (a.customers_per_region, a.CUSTOMERS_PER_REGION_SQL),
    (a.customer_email_changes, a.CUSTOMER_EMAIL_CHANGES_SQL),
    (r.product_quality_tags, r.PRODUCT_QUALITY_TAGS_SQL),
    (r.quarantine_bad_rows, r.QUARANTINE_BAD_ROWS_SQL),
    (r.enforce_order_schema, r.ENFORCE_ORDER_SCHEMA_SQL),
    (r.delivery_lag_by_month, r.DELIVERY_LAG_BY_MONTH_SQL),
    (r.orphan_order_lines, r.ORPHAN_ORDER_LINES_SQL),
    (r.late_arriving_customers, r.LATE_ARRIVING_CUSTOMERS_SQL),
    (r.duplicate_delivery_report, r.DUPLICATE_DELIVERY_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, small_dir, job, sql):
    assert_same(job(spark, small_dir), small_dir, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows(spark, data_root, job, sql):
    odd = f"{data_root}/odd"
    assert_same(job(spark, odd), odd, sql)
