"""Text preprocessing for language model training: extraction, deduplication, filtering and tokenization.

All document operators follow these conventions:

- Null text is treated as empty, and text is never truncated.
- A document is identified by its ID and text together. Rows that match on both get the same result. Rows that
  share only an ID are distinct documents. A null ID is a valid ID, but it ranks last when breaking ties.
- Only the ID and text columns are read. Reporting functions return only their documented columns. Functions
  that add a column overwrite any input column of the same name. Functions that filter rows return all input
  columns unchanged, regardless of their names.
- An empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
