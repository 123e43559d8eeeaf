"""Domain-independent DataFrame operators, all designed to handle skewed keys."""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that the library does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
