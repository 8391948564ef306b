"""Operators that turn a text corpus into training data: filtering, deduplication, search, mixing and packing.

Text operators expect an integer ``doc_id`` column and a ``text`` column. Vector operators expect an
integer ``vec_id`` column and an ``embedding`` column. Operators that add columns overwrite existing
columns of the same name and preserve all others.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task. Executors only need the third-party dependencies.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
