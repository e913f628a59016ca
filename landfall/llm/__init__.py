"""Operators for preparing language-model training data at scale.

Each module holds one operator: a general interface on DataFrames, and a function of
``(spark, root)`` that applies it to a whole table under ``root``. The code that runs in
Python workers is pickled by value, so executors need PySpark, numpy and pyarrow (and the
tokenizers or xxhash package where a module names it), but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
