"""Operators that prepare a text corpus for language model training. Nothing else in the library imports them.

Each operator reads only the columns listed in its docstring and returns new ones, so extra input columns are ignored
regardless of their names. Task code is pickled by value, so executors need the third-party dependencies installed,
but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
