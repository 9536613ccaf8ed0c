"""Operators that turn raw documents into training data for language models.

Text operators take a DataFrame with ``doc_id`` and ``text``; vector search operators take
``vec_id`` and ``embedding``. The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
