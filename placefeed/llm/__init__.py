"""Corpus preparation for language-model training: filtering, deduplication and packing.

Operators take and return DataFrames. Those that add columns preserve all input rows and columns,
except that an existing column with the same name is replaced. Nothing else in the library
depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
