"""Operators that prepare a text corpus for training language models.

Each takes a DataFrame of documents with ``doc_id`` and ``text`` columns. Unless noted otherwise,
null text is treated as empty, null or duplicate ``doc_id`` values pass through, other columns are
ignored regardless of name, and the output has one row per input row (none for empty input).
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it ships with tasks and executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
