"""Operators that turn a raw text corpus into training data.

Each module holds one operator with its own general interface; ``queries``
applies them to the standard tables of a source folder.
"""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with the job, so executors need not have this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
