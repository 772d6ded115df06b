"""Operators and jobs that prepare a text corpus for training language models."""

import sys

from pyspark import cloudpickle

# Task functions of this package travel with their jobs, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
