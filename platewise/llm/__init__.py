"""Operators that prepare training data for language models. Nothing else in the library depends on them.

Code that runs in Python workers is pickled by value, so the package does not need to be installed on executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
