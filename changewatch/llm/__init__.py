"""Operators that turn crawled pages and documents into training data for language models.

Nothing else in the library depends on this package. ``jobs`` applies each operator to a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
