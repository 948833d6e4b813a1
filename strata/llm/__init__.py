"""Preparation of text corpora for training language models.

Each module holds one operator with its general interface and one job
``job(spark, source_dir)`` that applies it to the stored tables ``documents``
or ``pages`` with production parameters.
"""

import sys

from pyspark import cloudpickle

# Send this package's functions to the executors with the job, so that it need not
# be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
