"""Batch and streaming jobs over a retail chain's purchases, built on PySpark."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle helpers by value so they ship with each task and only the driver needs the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
