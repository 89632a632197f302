"""Operators that prepare a text corpus for training language models.

They take a DataFrame of documents with an integer ``doc_id`` and a ``text``, and share these rules:

- Each input row is returned exactly once, with the operator's result columns added. Result columns
  overwrite input columns of the same name; any extra columns are passed through unchanged.
- Null text is treated as an empty string, text is never truncated, and an empty input produces an
  empty result.
- Ids may be null or duplicated. Rows are identified by id and text, and null ids sort last.
"""

import sys

from pyspark import cloudpickle

# Pickle by value: task code spans several modules, and executors may not have the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
