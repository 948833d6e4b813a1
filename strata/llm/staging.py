"""Intermediate tables that survive the loss of an executor."""

from __future__ import annotations

from pyspark.sql import DataFrame

from strata.session import shared_dir


def staged(df: DataFrame) -> DataFrame:
    """Compute a frame once and keep it in the cluster's shared folder.

    The folder is ``spark.checkpoint.dir``. Spark deletes the files when the frame
    is no longer referenced if ``spark.cleaner.referenceTracking.cleanCheckpoints``
    is set.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint()
