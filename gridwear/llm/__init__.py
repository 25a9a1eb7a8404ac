"""Text corpus preparation for language model training.

The operators extract, filter, deduplicate, decontaminate, redact and tokenize documents, and
search their embeddings. `gridwear.llm.queries` applies each of them to a directory of tables. The
rest of the library does not depend on this package.

Row-wise operators add columns to the input DataFrame. They preserve every row, including
duplicates, and every column, except that an output column overwrites one with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
