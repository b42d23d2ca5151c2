"""Equity market analytics on PySpark.

``functions`` contains column expressions, ``operators`` and ``models`` contain DataFrame
transformations, ``sources`` handles I/O, and ``streaming`` updates tables incrementally. ``plans``
composes them into jobs that take a SparkSession and a data directory.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so that the few executor-side helpers are serialized with their tasks, and
# executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
