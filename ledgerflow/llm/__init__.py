"""Operators that prepare training data for language models. The rest of the library does not import them.

Task code in these modules is pickled by value, so the package does not need to be installed on executors.
Within the library, that code may depend only on this subpackage and `operators.kernels`.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
