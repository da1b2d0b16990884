"""Corpus preprocessing for language model training: filtering, deduplication, tokenisation, packing and search.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need NumPy, pandas, PyArrow and the tokeniser libraries, but not tabloom.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
