"""Queries that promise an order return their rows in exactly that order."""

import pytest

from strata.plans import crash_analytics as cl
from strata.plans import crash_reports as cr
from tests.compare import assert_same, duck_connection

ORDERED = [
    (cr.report_fatalities_by_age, cr.REPORT_FATALITIES_BY_AGE_SQL),
    (cr.report_crashes_by_driver, cr.REPORT_CRASHES_BY_DRIVER_SQL),
    (cr.report_crash_factors, cr.REPORT_CRASH_FACTORS_SQL),
    (cl.crash_monthly_trend, cl.CRASH_MONTHLY_TREND_SQL),
]


@pytest.mark.parametrize("job, sql", ORDERED, ids=[job.__name__ for job, _ in ORDERED])
def test_rows_come_in_stated_order(spark, source_dir, job, sql):
    assert_same(job(spark, source_dir), duck_connection(source_dir), sql, ordered=True)
