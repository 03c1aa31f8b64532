"""Kernels that run inside a Spark task, on bounded batches of its partition."""

import sys

from pyspark import cloudpickle

# Serialize this code with the task closure, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
