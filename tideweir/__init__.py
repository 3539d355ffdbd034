"""Analytics for keyed event streams and time series on PySpark.

Packages, from the lowest layer up: ``functions`` are column expressions, ``operators`` transform
DataFrames, ``sources`` and ``sinks`` read and write them, ``streaming`` maintains operator state
across micro-batches, ``models`` score and embed text, ``jobs`` combine these into restartable
pipelines, and ``plans`` are predefined queries over a directory of tables.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few helpers that run in Python workers by value, so that this package does not need
# to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
