"""Operators that prepare text corpora for training language models.

Documents are DataFrames with an integer ``doc_id`` and a string ``text``. Each operator reads only its documented
columns. When it passes other columns through, an output column overwrites any input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that this package does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
