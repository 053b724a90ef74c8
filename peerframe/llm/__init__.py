"""Preparation of language-model training data: quality, duplicates, leaks, mixtures, formats.

Python code of this package travels to the executors with each job, so they
need numpy, pandas and pyarrow but no installed copy of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
