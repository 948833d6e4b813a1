"""Session settings and the shared working folder.

Jobs that store tables or streaming checkpoints put them under the folder the
cluster names in ``spark.checkpoint.dir``: it is shared by every executor and
survives the loss of any one of them. Nothing is written to a machine-local
temporary folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import SparkSession

# Settings the jobs are tuned for. Adaptive execution coalesces small shuffle
# partitions, splits skewed ones and re-plans joins from runtime sizes.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # A refresh sums its micro-batches' counts from the query's progress
    # reports; keep enough of them for a long backlog split into many batches.
    "spark.sql.streaming.numRecentProgressUpdates": "10000",
}


def build_session(app_name: str = "strata", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared working folder: ``spark.checkpoint.dir``.

    Falls back to the context's checkpoint folder. Where Spark runs on one machine
    the warehouse folder will do as well; a cluster must name a folder, since its
    default warehouse may lie on the driver's own disk.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    context_dir = spark.sparkContext.getCheckpointDir()
    if context_dir:
        return context_dir.rstrip("/")
    master = spark.sparkContext.master
    if master != "local" and not master.startswith("local["):
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def settled_area(spark: SparkSession, label: str, source_dir: str) -> tuple[str, str]:
    """The one (name, location) pair of the tables ``label`` built from ``source_dir``.

    A rerun, also in a new process, finds the tables of the run before and replaces them.
    """
    token = uuid.uuid5(uuid.NAMESPACE_URL, source_dir.rstrip("/")).hex[:12]
    return f"strata_{label}_{token}", f"{shared_dir(spark)}/strata/{label}-{token}"


def fresh_area(spark: SparkSession, label: str) -> tuple[str, str]:
    """A new, unique (name, location) pair under the shared folder.

    For work that must not meet tables or checkpoints left by an earlier run.
    """
    token = uuid.uuid4().hex[:12]
    name = f"strata_{label}_{token}"
    return name, f"{shared_dir(spark)}/strata/{label}-{token}"


def shuffle_partitions_for(input_bytes: int, target_bytes: int = 256 * 1024 ** 2,
                           minimum: int = 200) -> int:
    """A shuffle partition count giving about ``target_bytes`` of input each.

    Set ``spark.sql.shuffle.partitions`` from the largest input a job reads:
    adaptive execution coalesces partitions that turn out small, but it never
    splits a shuffle into more partitions than this count.
    """
    return max(minimum, -(-input_bytes // target_bytes))


def estimated_bytes(df) -> int:
    """Catalyst's size estimate of a frame (file sizes scaled to the columns read)."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def bucket_count_for(input_bytes: int, target_bytes: int = 1024 ** 3,
                     allowed: int = 100_000) -> int:
    """A power-of-two bucket count giving about ``target_bytes`` per bucket.

    ``allowed`` is the number of buckets that Spark accepts (its setting
    ``spark.sql.sources.bucketing.maxBuckets``).
    """
    wanted = max(1, -(-input_bytes // target_bytes))
    return min(1 << (wanted - 1).bit_length(), 1 << (allowed.bit_length() - 1))


Result = TypeVar("Result")


def run_parallel(tasks: Sequence[Callable[[], Result]], parallel: int) -> list[Result]:
    """Run independent actions (such as table writes) from a few threads.

    Spark schedules jobs submitted from several threads side by side, so small
    tables do not leave the cluster idle. Results come back in task order.
    """
    if parallel <= 1:
        return [task() for task in tasks]
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        return list(pool.map(lambda task: task(), tasks))
