"""Prepare text corpora and embeddings for training language models.

Operators read only their documented input columns, such as ``doc_id`` and ``text``, so extra
columns cannot cause name collisions. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code and fitted models by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
