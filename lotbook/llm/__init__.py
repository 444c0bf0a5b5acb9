"""Operators that prepare a text corpus for training language models.

Documents are DataFrames with an integer ``doc_id`` and a ``text`` column. Operators select only the
columns they need, so extra columns never cause name collisions. Filters preserve all input columns.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
