"""qasieve: Spark jobs that clean and analyse question-and-answer site data dumps.

The package turns raw dump tables (posts, users, tags, post links, extracted XML
lines and archive index pages) into a facts table, measures how much removing
low-quality answers raises each question's mean answer score, and publishes the
results to Parquet or a JDBC database.  Every operator is a function from
DataFrames to DataFrames; only the jobs in ``qasieve.plans`` and
``qasieve.streaming`` read or write storage.
"""

__all__ = ["session", "schemas"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python helpers defined in this package travel to executors by value, so
# workers need no installed copy of the package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
