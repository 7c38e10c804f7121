"""Text corpus preprocessing for language model training.

The operators take a DataFrame with ``doc_id`` and ``text`` and ignore all other columns, regardless
of their names. Unless documented otherwise, they handle edge cases the same way:

- Null text is treated as an empty string. Texts are processed without chunking, so a task needs
  about 20 times the size of its longest text in memory.
- A document is identified by its (id, text) pair, so ids may be null or non-unique. Rows with the
  same id and text count as one document, and each row receives that document's result.
- Empty input produces empty output.

Operators that use Python workers set ``spark.sql.execution.arrow.maxBytesPerBatch`` to 2 MB for the rest of the
session, unless it is already set. Spark only reads this setting at execution time.

No other part of the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Serialize this package with the tasks so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
