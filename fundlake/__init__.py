"""Spark jobs that turn downloaded archives of investment fund filings into analytics reports."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle executor-side helpers by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
