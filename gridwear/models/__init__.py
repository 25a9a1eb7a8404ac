"""Failure models, with utilities for feature selection, evaluation and explainability.

Trees are trained on counts and histograms aggregated by Spark tasks. Regressions aggregate their
statistics the same way and solve only feature-sized systems on the driver. Training rows are never
collected.
"""

import sys

from pyspark import cloudpickle

# Pickle the few NumPy functions that run in tasks by value, so this package does not need to be
# installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
