"""Preparing text, page and vector tables for training language models."""

import sys

from pyspark import cloudpickle

# Code that runs on executors travels with the task, so they need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
