"""Text corpus preparation for language model training: filtering, deduplication, scoring, mixing and packing.

See README.md in this directory for the operators. Nothing else in the library depends on them.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors. As a result, code that
# runs on executors must not depend on the rest of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
