"""NumPy kernels that process batches and groups inside Spark tasks.

They are pickled by value with each task, so executors need NumPy and Arrow but do not need this library installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
