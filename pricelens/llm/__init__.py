"""Operators that prepare text and embeddings for model training.

Their functions travel to the executors with each task, so the executors need numpy and
pyarrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
