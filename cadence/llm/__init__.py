"""Operators that prepare text corpora and vectors for model training."""

import sys

from pyspark import cloudpickle

# Executors get these functions with their code, so they need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
