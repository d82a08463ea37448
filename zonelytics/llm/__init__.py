"""Text corpus preprocessing for language models: extraction, scoring, deduplication and tokenization.

All operators in this package follow these conventions:

* Null text is treated as empty, and text is never truncated.
* Empty input produces an empty result with the usual output schema.
* Operators that add columns overwrite existing columns of the same name and preserve all others.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
