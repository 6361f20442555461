"""Operators that prepare a text corpus for training language models.

They filter, deduplicate, score and tokenize a DataFrame with ``doc_id`` and ``text`` columns.
Unless documented otherwise, each operator returns one row per input row, treats null text as an
empty string, overwrites input columns that share a name with an output column, and passes all other
columns through.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so it need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
