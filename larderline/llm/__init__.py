"""Text corpus preprocessing for language model training.

Operators take a DataFrame with ``doc_id`` and ``text``. Both may contain duplicates or nulls.
Row-wise operators add their output columns, replacing any with the same name. Cross-row operators
ignore other columns and return one narrow row per input row, in which ``text_hash`` distinguishes
rows that share an id; use ``corpus.filter_documents`` to apply their results.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so the library does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
