"""Reports on landed deliveries against their statements and made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest

from strata.plans import reports
from tests.oracle import assert_same

CASES = [(reports.delivery_health_by_day, reports.DELIVERY_HEALTH_BY_DAY_SQL),
         (reports.rescued_field_report, reports.RESCUED_FIELD_REPORT_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[case[0].__name__ for case in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_expected_sql(spark, data_root, folder, job, sql):
    assert_same(job(spark, f"{data_root}/{folder}"), f"{data_root}/{folder}", sql)


def test_days_without_deliveries_count_as_zero(spark):
    landed = [(dt.datetime(2024, 1, day, 5), f"f{day}") for day in (1, 1, 1, 4)]
    rows = spark.createDataFrame(landed, "delivered_at timestamp_ntz, delivery_file string")
    found = [tuple(row)[2:] for row in reports.delivery_health({"a": rows}).orderBy("day").collect()]
    assert found == [(3, 1, None, None), (0, 0, 3.0, 0.0), (0, 0, 1.5, 0.0), (1, 1, 0.0, None)]


def test_fields_are_told_apart_exactly(spark):
    day = dt.datetime(2024, 1, 1)
    texts = ['{"A": "x", "a": "x "}', '{"a":"x","b":null}', '{"a": {"c": 1}, "known": 2}', "[1]", "no object", None, "", '"a"']
    rows = spark.createDataFrame([(text, day, 1) for text in texts], "_rescued_data string, delivered_at timestamp_ntz, known int")
    found = {row.field: (row.rows, row.distinct_values, row.known_column) for row in reports.rescued_fields({"t": rows}).collect()}
    assert found == {"A": (1, 1, False), "a": (3, 3, False), "known": (1, 1, True)}
