"""Preparation of text corpora for language-model training, as Spark jobs."""

import sys

from pyspark.cloudpickle import register_pickle_by_value

# Functions that run in tasks take this package's code along, so that executors
# need numpy, pyarrow and tokenizers but not an installed copy of the library.
register_pickle_by_value(sys.modules[__name__])
