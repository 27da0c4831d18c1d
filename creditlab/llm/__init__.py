"""Building blocks for preparing language-model training data at corpus scale.

Functions that run inside Spark's Python workers are shipped with each job, so executors
need only the public packages they import, not this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
