"""Operators that transform a raw text corpus into training data for language models.

Documents are rows with ``doc_id`` and ``text`` columns. Every operator treats null text as empty,
processes texts without truncation, and returns an empty result for empty input. Operators that add
columns overwrite existing columns of the same name. Other extra columns are left unchanged,
regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
