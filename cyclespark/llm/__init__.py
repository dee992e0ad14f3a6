"""Operators that prepare a text corpus for training language models.

Filtering: ``quality``, ``toxicity``, ``licenses``, ``url_filter`` and ``decontamination``.
Deduplication: ``minhash`` and ``embedding_dedup``. Scoring: ``context_tree`` and ``unigram``.
Output: ``chat`` and ``packing``. ``queries`` applies them to a folder of Parquet tables.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Serialize the NumPy kernels with each task, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
