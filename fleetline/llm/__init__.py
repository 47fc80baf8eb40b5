"""Operators that prepare text corpora for language-model training."""

import sys

from pyspark import cloudpickle

# Ship the functions of this package with each task, so that executors need not
# have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
