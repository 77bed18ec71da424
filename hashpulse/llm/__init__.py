"""Operators that turn a raw corpus into training data for language models.

Documents have an integer ``doc_id`` and a ``text``. Unless an operator documents otherwise:

- null text is treated as an empty string, and text is always read in full;
- rows with a null id are processed normally, but rank last wherever the smallest id is preferred;
- empty input produces an empty result with the usual schema;
- extra columns are ignored or passed through, and are overwritten by result columns of the same name.

Intermediate tables are written under ``spark.checkpoint.dir``, so only one step is recomputed if an executor is lost.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
