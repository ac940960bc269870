"""Corpus preprocessing for language model training: cleaning, deduplication, source mixing and tokenization.

Each operator reads only the specified columns and uses fixed output column names, so other input columns can have
any name. Operators that return documents preserve all input columns.

Operators that run Python UDFs set the session's `spark.sql.execution.arrow.maxBytesPerBatch` to 4 MB if it is unset.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors need only the third-party dependencies, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
