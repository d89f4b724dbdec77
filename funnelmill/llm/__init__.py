"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and executors need only NumPy, PyArrow and xxhash.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
