"""Approximate aggregates checked against exact answers computed by DuckDB."""

from __future__ import annotations

import math

import pytest

from strata.plans import analytics as a
from strata.plans import sql_fragments as q
from tests.oracle import duck_rows

DATED = f"""WITH {q.current_lines()},
d AS (SELECT *, {q.order_time()} AS t FROM current_lines)"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_buyers_within_five_percent(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    _, exact = duck_rows(d, f"""{DATED}
        SELECT CAST(date_trunc('month', t) AS DATE), count(DISTINCT customer_id) FROM d GROUP BY 1""")
    exact = dict(exact)
    got = {r.month: r.customers for r in a.approx_distinct_customers_per_month(spark, d).collect()}
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n, (month, got[month], n)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantiles_within_rank_bounds(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    _, rows = duck_rows(d, f"""{DATED}
        SELECT CAST(year(t) AS INTEGER), list(total_amount ORDER BY total_amount) FROM d
        WHERE t IS NOT NULL AND total_amount IS NOT NULL GROUP BY 1""")
    values = dict(rows)
    got = {r.year: (r.p50, r.p90, r.p99) for r in a.approx_amount_quantiles_per_year(spark, d).collect()}
    assert set(got) == set(values)
    for year, xs in values.items():
        n = len(xs)
        for qv, est in zip((0.5, 0.9, 0.99), got[year]):
            i = max(1, math.ceil((qv - 0.01) * n))
            j = min(n, math.ceil((qv + 0.01) * n))
            assert xs[i - 1] <= est <= xs[j - 1], (year, qv, est)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_heavy_hitters_reported(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    _, rows = duck_rows(d, f"""{DATED}
        SELECT product_id, count(*) FROM d WHERE product_id IS NOT NULL GROUP BY 1""")
    exact = dict(rows)
    total = sum(exact.values())
    got = {r.product_id: r.lines for r in a.approx_top_products(spark, d).collect()}
    for p, n in exact.items():
        if n >= 0.0005 * total:
            assert p in got
        if n < 0.00025 * total:
            assert p not in got
    for p, est in got.items():
        assert abs(est - exact[p]) <= 0.00025 * total
