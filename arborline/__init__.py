"""Spark jobs that clean, enrich, analyse and publish a region's street-tree inventory."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so that the few helpers that run inside tasks work without installing the package on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
