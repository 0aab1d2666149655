"""Preparing text corpora for language-model training.

Each module is one operator over DataFrames of documents, web pages, conversations or
benchmark items, with a ``run_...`` job that applies it to a folder of Parquet tables.
"""

import sys

from pyspark import cloudpickle

# Functions sent to Python workers carry their own code, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
