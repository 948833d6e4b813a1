"""Physical plans: filters reach the scan, no Python UDF, no sort-based aggregation."""

import pytest

from strata.plans import casualty_analytics as ca
from strata.plans import crash_analytics as cl
from strata.plans import crash_checks as cc
from strata.plans import crash_gold as cg
from strata.plans import crash_reports as cr
from strata.plans import passenger_analytics as pa

ANALYSES = [cl.crashes_by_year_region_severity, cl.street_crash_totals, cl.lga_suburb_breakdown,
            cl.dca_group_breakdown, cl.crash_monthly_trend, ca.casualty_band_share,
            ca.restraint_breakdown_by_severity, cc.crash_count_reconciliation, cc.casualty_count_reconciliation,
            cc.flag_recode_profile, cr.report_fatalities_by_age, cr.report_crash_factors,
            cg.fatality_reconciliation_audit, pa.airport_month_breakdown, pa.airport_case_variants]


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", ANALYSES, ids=[j.__name__ for j in ANALYSES])
def test_no_python_and_no_sorting_aggregate(spark, source_dir, job):
    plan = physical(job(spark, source_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "SortAggregate" not in plan


def test_report_years_reach_the_scan(spark, source_dir):
    plan = physical(cr.report_crash_factors(spark, source_dir))
    assert "PushedFilters: [In(crash_year, [2020,2021,2022])" in plan


def test_scan_reads_only_needed_columns(spark, source_dir):
    plan = physical(cl.crash_duplicate_check(spark, source_dir))
    assert "ReadSchema: struct<crash_ref_number:bigint>" in plan
