"""Preparation of text corpora for language-model training, as Spark jobs."""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the workers by value, so those need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
