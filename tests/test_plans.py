"""Physical plans: built-in expressions only (no Python evaluation outside the named Python
function), and scans that read only the columns a job needs."""

from __future__ import annotations

import contextlib
import io

import pytest

from strata.plans import analytics, explore, reports, silver


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", [silver.silver_orders, explore.order_rankings_per_year,
                                 analytics.revenue_by_region_year, analytics.rfm_scores,
                                 reports.orphan_order_lines, reports.delivery_lag_by_month])
def test_no_python_evaluation(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert "EvalPython" not in plan


def test_python_function_runs_arrow_batched(spark, small_dir):
    plan = _plan(explore.brand_upper(spark, small_dir))
    assert "ArrowEvalPython" in plan


@pytest.mark.parametrize("job", [analytics.revenue_by_year, analytics.revenue_by_region_year,
                                 analytics.top_customers_per_year])
def test_scans_skip_the_rescue_column(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    schemas = [line for line in plan.splitlines() if line.strip().startswith("ReadSchema")]
    assert schemas and all("_rescued_data" not in line for line in schemas)
