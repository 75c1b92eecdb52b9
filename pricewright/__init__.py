"""Catalog price prediction on Spark: parsing, features, boosted trees, blending and reports."""

import sys

from pyspark import cloudpickle

# Pickle the few executor-side functions by value, so executors need numpy, pandas and pyarrow
# but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
