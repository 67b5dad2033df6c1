"""Build, evaluate and diagnose movie recommenders on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle the NumPy routines that run inside tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
