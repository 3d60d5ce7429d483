"""Preparation of text corpora for training language models. Nothing else in the library depends on this package.

All operators share these rules:

* Texts are never truncated. Null text is treated as empty, and invalid UTF-8 as U+FFFD.
* Every input row produces its own output row, including duplicates and null ids. Empty input produces empty output.
* Per-document operators add columns to their input, replacing existing columns with the same names.
  Operators that compare rows read only the id and the text or vector, and ignore all other columns.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
