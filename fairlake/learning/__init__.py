"""Models trained on Spark: random forests, a decision tree and logistic regression.

Includes hyperparameter search and persistence for the forests.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
