"""Reruns replace the stored tables, within a session and in a new process."""

import os
import subprocess
import sys
import textwrap
from strata.sources import feeds
from tests.conftest import data_root

JOB = textwrap.dedent("""
    import sys
    from strata.plans.crash_gold import crash_vehiclestype_gold
    from strata.plans.crash_silver import roadcrash_silver
    from strata.session import build_session, settled_area
    shared, source = sys.argv[1:]
    spark = build_session("rerun-job", master="local[2]", shuffle_partitions=2, extra_conf={"spark.checkpoint.dir": shared})
    for _ in range(2):
        counts = [job(spark, source).count() for job in (roadcrash_silver, crash_vehiclestype_gold)]
    area = settled_area(spark, "silver", source)[1]
    print("counts", *counts, spark.read.parquet(area + "/roadcrash_silver").count())
""")


def test_rerun_in_a_new_process_replaces_the_tables(spark, tmp_path):
    source = os.path.join(data_root(), "sf0.001")
    crashes = feeds.read_feed(spark, source, feeds.CRASH_LOCATIONS).count()
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    said = []
    for _ in range(2):
        job = subprocess.run([sys.executable, "-c", JOB, f"file://{tmp_path}", source], capture_output=True, text=True,
                             timeout=300, env=dict(os.environ, PYTHONPATH=repo), cwd=tmp_path)
        assert job.returncode == 0, job.stderr[-2000:]
        said.append([int(n) for n in job.stdout.split("counts")[1].split()])
    assert said[0] == said[1]
    assert said[0][0] == said[0][2] == crashes and said[0][1] > 0
