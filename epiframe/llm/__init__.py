"""Operators that prepare text collections for language-model training.

Each module holds one operator over DataFrames; ``jobs`` has the ready-to-run
queries over a folder of tables. Nothing outside this package imports it.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel with the tasks, so executors need no installed copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
