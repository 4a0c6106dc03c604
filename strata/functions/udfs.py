"""Named functions callable from SQL.

The discounted price is a SQL function, so Catalyst inlines it into a plain
multiplication. The upper-cased brand is a registered Python function, kept
because jobs call it by name from SQL; it runs Arrow-batched and pipelines
that only need the value use the built-in ``upper`` instead.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

DISCOUNT_FUNCTION = "discount_price"
UPPER_FUNCTION = "upper_brand"
# The discount applied to list prices: ten percent off.
DISCOUNT_FACTOR = "0.90"


def register_discount_function(spark: SparkSession, name: str = DISCOUNT_FUNCTION,
                               database: str | None = None) -> str:
    """Create or replace the SQL function ``name(price DOUBLE) = price * 0.90``.

    The result is in double arithmetic and unrounded; NULL stays NULL. With a
    database the function is stored in the catalog, otherwise it is temporary.
    Returns the name to call it by.
    """
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        qualified = f"{database}.{name}"
        spark.sql(f"CREATE OR REPLACE FUNCTION {qualified}(p_price DOUBLE) RETURNS DOUBLE "
                  f"RETURN p_price * {DISCOUNT_FACTOR}")
        return qualified
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(p_price DOUBLE) RETURNS DOUBLE "
              f"RETURN p_price * {DISCOUNT_FACTOR}")
    return name


@F.pandas_udf(StringType())
def _upper_series(brand: pd.Series) -> pd.Series:
    # str.upper applies full Unicode case mapping ('ß' becomes 'SS'); NULL stays NULL.
    return brand.str.upper()


def register_upper_function(spark: SparkSession, name: str = UPPER_FUNCTION) -> str:
    """Register the Arrow-batched upper-casing function under ``name`` for SQL."""
    spark.udf.register(name, _upper_series)
    return name
