"""Operators that prepare text corpora for training language models.

Documents are rows with `doc_id` and `text` columns. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with task closures, so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
