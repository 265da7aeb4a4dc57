"""Text preprocessing for language model training: profiling, cleaning, mixing and packing.

The operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Each
module ends with a job that applies its operator to a stored table, usually ``documents``.

Unless an operator documents otherwise:

* Null text is treated as empty, and a word is a run of characters other than ASCII whitespace.
* Ids may be duplicated or null. Rows are identified by id and text hash, so rows that match on
  both get the same result. Null ids sort first.
* Other columns may have any name. They are ignored or passed through.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors only need its dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
