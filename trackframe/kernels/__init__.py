"""The NumPy steps that run inside tasks, each on the bounded share of rows that an operator hands it.

They are vectorised across all groups of an Arrow batch, and import nothing from the rest of the package.
"""

import sys

from pyspark import cloudpickle

# Kernels travel with their tasks, so executors need NumPy, pandas and PyArrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
