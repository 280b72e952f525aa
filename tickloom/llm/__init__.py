"""Operators for preparing LLM training corpora: filtering, deduplication, tokenization and search.

Nothing else in the library depends on this package. It requires ``tokenizers``, ``xxhash`` and ``zstandard``.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
