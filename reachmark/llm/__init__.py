"""Corpus preparation for LLM training: filtering, deduplication, mixing and tokenization.

Operators take a DataFrame with ``doc_id`` and ``text`` columns. Unless documented otherwise:

* null text is treated as an empty string, and text is never truncated;
* each input row produces one output row, including duplicates and rows with a null ``doc_id``;
* other columns are ignored, so they cannot cause name collisions;
* empty input produces an empty result with the usual output schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the dependencies but not this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
