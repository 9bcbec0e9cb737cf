"""rankfold: collaborative filtering on Spark DataFrames.

Ingests and profiles user-item ratings, splits them reproducibly, factorises
the rating matrix by alternating least squares or by exact or stratified
stochastic gradient descent, scores pairs, recommends, and reports errors,
all as DataFrame jobs that keep ratings and factors on the executors.

Functions of this package that run inside Python tasks (the gradient kernel,
the top-k scorers, the fold-in solver) are shipped to executors by value, so
executors need only NumPy, pandas and PyArrow, not the package itself.
"""

import sys

from pyspark import cloudpickle as _cloudpickle

__version__ = "0.1.0"

_cloudpickle.register_pickle_by_value(sys.modules[__name__])
