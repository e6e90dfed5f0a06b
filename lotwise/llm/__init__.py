"""Preparation of text corpora for language-model training: filtering, deduplication, packing and output."""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers are shipped by value: executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
