"""Operators that prepare text corpora for training language models."""

import sys

from pyspark import cloudpickle

# Executors get these functions with each task, so they need no copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
