"""Operators that prepare text corpora for language-model training."""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the tasks with each job, so executors
# need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
