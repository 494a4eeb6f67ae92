"""Gleanery: Spark jobs that turn scraped rental ads and incoming campaign files into validated tables."""

import sys

from pyspark import cloudpickle

# Pickle the few executor-side helpers by value, so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
