"""Prepare a text corpus for language-model training.

Nothing else in the library depends on this package. Its operators take DataFrames and return
DataFrames; ``queries`` applies them to the tables of a data folder.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors need only the third-party packages installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
