"""Text corpus preprocessing for language model training: filtering, deduplication, mixing and packing.

Nothing else in the library depends on this subpackage. ``jobs`` applies each operator to the tables
in a data directory. See this package's README for usage.
"""

import sys

from pyspark import cloudpickle

# Pickle this subpackage by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
