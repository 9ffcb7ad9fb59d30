"""Text, page and embedding operators for preparing language-model training data."""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers travel with their code, so executors need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
