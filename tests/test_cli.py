"""The command line runs registered jobs and writes their results."""

from strata.__main__ import jobs, main


def test_job_writes_its_result(spark, source_dir, tmp_path):
    out = f"file://{tmp_path}/factors"
    assert main(["job", "report_crash_factors", "--source-dir", source_dir, "--output", out], spark) == 0
    from strata.plans.crash_reports import report_crash_factors
    written, expected = spark.read.parquet(out), report_crash_factors(spark, source_dir)
    assert written.exceptAll(expected).count() == 0 and expected.exceptAll(written).count() == 0
