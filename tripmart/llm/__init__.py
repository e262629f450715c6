"""Operators that prepare text corpora for training language models. No other package imports this one."""

from pyspark import cloudpickle

import tripmart

# Pickle library functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(tripmart)
