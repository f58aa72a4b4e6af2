"""Operators that turn raw text and web pages into training data for language models.

Documents have an integer ``doc_id`` and a ``text`` column. Each operator adds its output columns
to the input, replacing any with the same name. All other columns pass through unchanged,
regardless of name or type.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
