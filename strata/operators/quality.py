"""Row rules, quarantine and schema conformance.

Rules are named boolean expressions. Tagging adds the names of the rules a row
fails as an array, in rule order, so one pass both routes rows (pass on, or
set aside) and feeds the failure counts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.functions.columns import order_time

FAILED = "failed_rules"


def load_rules() -> dict[str, dict[str, Column]]:
    """Load rules per dataset, in order: rule name -> condition a valid row meets."""
    return {
        "customers": {"customer_id_not_null": F.col("customer_id").isNotNull()},
        "products": {"product_id_not_null": F.col("product_id").isNotNull(),
                     "product_name_not_null": F.col("product_name").isNotNull()},
        "order_lines": {"order_date_parses": order_time("order_date").isNotNull()},
    }


class SchemaMismatchError(ValueError):
    """A batch lacks columns its declared schema requires."""


def tag_failed_rules(df: DataFrame, rules: Mapping[str, Column], col: str = FAILED) -> DataFrame:
    """Add ``col``: the names of the rules the row fails, in rule order; empty when it passes.

    A rule whose condition is NULL counts as failed.
    """
    checks = [F.when(~F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules.items()]
    return df.withColumn(col, F.filter(F.array(*checks), lambda x: x.isNotNull()))


def split_by_rules(df: DataFrame, rules: Mapping[str, Column]) -> tuple[DataFrame, DataFrame]:
    """(passing rows without the tag, failing rows with ``failed_rules``)."""
    tagged = tag_failed_rules(df, rules)
    return (tagged.filter(F.size(FAILED) == 0).drop(FAILED),
            tagged.filter(F.size(FAILED) > 0))


def failure_counts(failed: DataFrame, dataset: str, rule_names: Sequence[str]) -> DataFrame:
    """One row per rule, also when nothing fails: dataset, rule, failed_rows."""
    spark = failed.sparkSession
    names = spark.createDataFrame([(dataset, r, i) for i, r in enumerate(rule_names)],
                                  "dataset string, rule string, _i int")
    counts = (failed.select(F.explode(FAILED).alias("rule"))
              .groupBy("rule").agg(F.count(F.lit(1)).alias("failed_rows")))
    return (names.join(counts, "rule", "left")
            .select("dataset", "rule", F.coalesce("failed_rows", F.lit(0)).cast("long")
                    .alias("failed_rows")))


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Conform a batch to ``schema``: exactly its columns, in its order, cast to its types.

    Names match case-insensitively. Values that do not cast become NULL.
    Missing columns fail the batch with an error naming every one of them.
    """
    by_lower = {c.lower(): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in by_lower]
    if missing:
        raise SchemaMismatchError(f"batch lacks required column(s): {', '.join(missing)}")
    return df.select(*[F.col(by_lower[f.name.lower()]).try_cast(f.dataType).alias(f.name)
                       for f in schema.fields])
