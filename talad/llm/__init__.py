"""Operators that prepare text corpora for training language models."""

import sys

from pyspark import cloudpickle

# Executors get the functions of this package with the tasks and need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
