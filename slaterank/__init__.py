"""Rank the ads within each display and evaluate ranking quality.

``sources``    typed tables, raw CSV inputs and job output tables
``functions``  column expressions
``operators``  DataFrame transformations: splitting, scoring, ranking, metrics, models
``plans``      batch jobs, each taking ``(spark, folder)``
``streaming``  Structured Streaming jobs that keep stored tables up to date
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few Python functions that run in tasks by value, so the package does not need to be
# installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
