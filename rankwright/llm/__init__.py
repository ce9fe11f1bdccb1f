"""Operators for preparing text corpora to train language models."""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers are sent along with their task, so the
# workers need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
