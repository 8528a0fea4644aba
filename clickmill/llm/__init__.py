"""Text corpus preprocessing for language model training.

Each module provides one operator, a DataFrame-to-DataFrame function. All follow these conventions:

- Documents have an integer ``doc_id`` and a ``text``. Null text is treated as empty.
- Each row is a separate document, even if its id is null or duplicated.
- Columns that an operator does not read are passed through. An input column with the same name as
  an output column is overwritten.
- Texts are processed in full, and empty input produces empty output.
- Intermediate results are materialized as tables under ``spark.checkpoint.dir``, so only the
  current step is recomputed if an executor is lost.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors need only its dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
