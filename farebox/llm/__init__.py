"""Operators for preparing language-model training data with Spark.

Functions of this package that run inside Python workers travel with their
task, so executors need numpy, pyarrow and tokenizers but no copy of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
