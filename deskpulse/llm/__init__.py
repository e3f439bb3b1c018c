"""Operators that prepare text corpora and embeddings for training language models.

The rest of the library does not depend on this package. Its executor-side code is pickled by value and shipped with
each job, so executors only need the third-party libraries installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
