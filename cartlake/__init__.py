"""Apache Spark data pipelines for an online shop.

``functions`` contains column expressions, ``operators`` DataFrame transformations, ``sources``
readers and table storage, ``plans`` batch jobs, ``streaming`` streaming jobs, and ``queries``
predefined queries that run all of these against a directory of input tables.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the helpers used in tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
