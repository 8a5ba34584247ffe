"""Preparing a text corpus for language-model training: filter, deduplicate, mix and tokenize.

Operators take DataFrames. Documents have a bigint ``doc_id`` and a string ``text``. An operator
that adds columns preserves the input columns, overwriting any that share a name with a new one.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
