"""Operators that prepare a text corpus for training language models.

By convention, an operator that appends columns passes all others through and overwrites any input
column with the same name as an output column. Texts are always processed in full.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need this package's dependencies but not the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
