"""Split videos, extract their frames and keep frame tables up to date with Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the helpers that run inside tasks by value, so this package doesn't have to be installed
# on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
