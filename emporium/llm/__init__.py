"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a DataFrame of documents (or messages).  Operators name the
columns they read and ignore all others; ``queries`` applies them to a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with the job, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
