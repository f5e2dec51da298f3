"""Text corpus preparation for language models: extract, filter, deduplicate, mix, encode, search.

Nothing else in triplake depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle kernels by value with each task so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
