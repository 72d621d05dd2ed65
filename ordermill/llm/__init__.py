"""Operators that turn a corpus of documents into training data for language models.

Documents are DataFrames with an integer ``doc_id`` and a ``text`` column. Unless documented
otherwise, operators read only these columns, so other columns can't collide with their output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
