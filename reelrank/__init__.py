"""Ratings analytics and movie recommendations on PySpark."""

import sys

from pyspark import cloudpickle

# Pickle the few executor-side functions by value, so executors need NumPy and PyArrow but do not
# need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
