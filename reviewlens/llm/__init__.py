"""Preparation of text corpora for language-model training.

Each module holds one operator on DataFrames with its own general interface;
``jobs`` applies them to the tables of a data folder.
"""

import sys

from pyspark import cloudpickle

# Functions that run on executors travel with their helpers, so a cluster
# needs no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
