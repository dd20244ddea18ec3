"""Prepare text corpora and embeddings for language model training.

The operators expect fixed column names: ``doc_id``, ``text``, ``lang`` and ``source`` for documents, ``vec_id`` and
``embedding`` for vectors, and ``url`` for pages. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
