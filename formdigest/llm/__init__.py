"""Operators that turn a raw document corpus into language-model training data.

The functions that these operators run inside Python tasks travel with the
tasks, so executors need Python with pyarrow and numpy but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
