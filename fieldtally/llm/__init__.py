"""Text preprocessing for LLM training: filtering, deduplication, scoring and tokenisation.

The operators take a DataFrame with an integer ``doc_id`` and a ``text`` column. They read only
their documented columns, so extra columns may have any name and pass through filters unchanged.
Texts are never truncated: a task holds a batch of a few megabytes, or a single larger text.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the dependencies installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
