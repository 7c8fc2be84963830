"""Operators that prepare text and vectors for training language models.

Each module holds one operator over DataFrames; :mod:`lexitrend.llm.queries`
applies them, with production parameters, to a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers travel with the job, so the executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
