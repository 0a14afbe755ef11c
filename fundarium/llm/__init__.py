"""Text corpus preparation for language model training: filtering, deduplication, formatting and packing.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party libraries but not this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
