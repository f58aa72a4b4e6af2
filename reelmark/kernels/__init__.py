"""The few steps that run as NumPy or Arrow code inside tasks, each on a batch of bounded size."""

import sys

from pyspark import cloudpickle

# The code travels with the job, so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
