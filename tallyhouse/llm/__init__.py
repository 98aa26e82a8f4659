"""Operators that prepare text for training language models: filter, deduplicate, mix, tokenize and pack.

Nothing else in the library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle this subpackage by value so that only the driver needs it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
