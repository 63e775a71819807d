"""Build, maintain and analyse a graph of people who are mentioned near each other in the news."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the Arrow helpers by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
