"""Library test suite. Set ``TEST_DATA_DIR`` to the directory that contains sf0.001, sf0.01 and sf0.1."""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
