"""Operators that prepare a text corpus for training language models.

A corpus is a DataFrame with the columns ``doc_id`` and ``text``. Unless its docstring says otherwise, every operator

- processes each text without truncation, and treats a null text as empty;
- returns one result per input row, including duplicate rows and rows with a null id;
- returns an empty DataFrame for an empty corpus;
- ignores all other columns, regardless of their names. Operators that filter a corpus return its columns unchanged.

Task code is pickled by value, so this library does not need to be installed on the executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
