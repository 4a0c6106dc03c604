"""Inactive customers are erased from every layer, once."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from strata.plans import privacy
from strata.sources.landing import Sources
from strata.sources.store import TableStore
from tests.oracle import assert_same, normalized


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_no_layer_holds_the_removed_values(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    assert_same(privacy.anonymize_inactive_customers(spark, source), source, privacy.ANONYMIZE_INACTIVE_CUSTOMERS_SQL)
    lines = Sources(spark, source).order_lines
    inactive = privacy.inactive_customers(lines, privacy.INACTIVE_BEFORE)
    assert inactive.count() > 0
    for table, columns in (("bronze.customers", privacy.PERSONAL), ("silver.customers", ["full_name", "domains", "email"]),
                           ("gold.dim_customer", privacy.PERSONAL_IN_DIMENSION)):
        kept = spark.table(table).join(inactive, "customer_id", "left_semi")
        assert kept.count() > 0 and kept.filter(F.coalesce(*columns).isNotNull()).count() == 0
    keys = spark.table("gold.dim_customer").agg(F.count_distinct("DimCustomerKey"), F.max("DimCustomerKey")).first()
    assert keys[0] == keys[1]
    tables = {name: normalized(map(tuple, spark.table(f"{name}").collect())) for name in ("bronze.customers", "gold.dim_customer")}
    root = {name: spark.sql(f"DESCRIBE TABLE EXTENDED {name}.{table}").filter("col_name = 'Location'").first().data_type
            .rsplit("/", 2)[0] for name, table in (("bronze", "customers"), ("gold", "dim_customer"))}
    stores = [TableStore(spark, root.get(name, root["bronze"] + "-silver"), name) for name in ("bronze", "silver", "gold")]
    privacy.anonymize(spark, lines, *stores)
    assert tables == {name: normalized(map(tuple, spark.table(f"{name}").collect())) for name in tables}
