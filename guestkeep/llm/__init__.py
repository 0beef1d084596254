"""Operators that prepare text corpora for training language models. Nothing else in the library depends on them.

They share these conventions:

- Documents are rows with an integer ``doc_id`` and a ``text``; the column names are configurable.
- Null text is treated as an empty string, and an empty input table produces an empty result.
- When input columns are passed through, an output column replaces any input column with the same name.
"""

import sys

from pyspark import cloudpickle

# Serialize this code with the tasks, so executors need NumPy, pandas, PyArrow, xxhash and tokenizers installed,
# but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
