"""Text corpus preparation for language model training: extraction, filtering, deduplication, mixing and packing.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
