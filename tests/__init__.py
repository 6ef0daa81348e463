"""Tests for passagemill."""

import sys

from pyspark import cloudpickle

# Python workers cannot import this package, so pickle the tests' fake models by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
