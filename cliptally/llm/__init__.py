"""Text corpus preprocessing for language model training.

Operators take and return DataFrames with `doc_id` and `text` columns. Every row is treated as a document,
even if its id is null or duplicated. Other columns pass through unless an output column with the same name
overwrites them. `jobs` applies the operators to the tables in a directory.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
