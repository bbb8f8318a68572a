"""Executor-side kernels for the corpus operators. Each processes a bounded block of rows."""

import sys

from pyspark import cloudpickle

# Pickle kernels by value, so executors need the third-party libraries installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
