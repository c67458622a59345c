"""Text corpus preprocessing for language model training.

Documents are DataFrames with an integer ``doc_id`` column and a ``text`` column. Other columns are
ignored or passed through. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
