"""Preparing text corpora for language-model training.

Each module is one operator on a table of documents (``doc_id``, ``text``,
``lang``, ``source``, ``n_chars``) or of embedding vectors; ``jobs`` applies
them to the tables in a folder.  The operators read only the columns they
name and return only columns of their own, so extra columns of any name in the
input never clash.  A null text counts as an empty one unless an operator says
otherwise.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors by value, so a cluster
# needs the package on the driver only.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
