"""Text preprocessing for language model training: filtering, deduplication, scoring and tokenisation.

Document DataFrames must have `doc_id` and `text` columns and may have others. Nothing else in the library
depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
