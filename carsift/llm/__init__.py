"""Operators that prepare a text corpus for training a language model.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Duplicate
rows are allowed, but different texts must have different ids. Each function documents how it handles
nulls, empty texts and duplicate rows. Empty input produces empty output, texts are never truncated,
and extra input columns cannot collide with an operator's internal columns.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
