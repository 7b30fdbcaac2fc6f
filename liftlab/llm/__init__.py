"""Text corpus preprocessing for language model training.

- Deduplication: ``substring_dedup``, ``simhash`` and ``decontamination``.
- Scanning: ``licenses`` and ``secret_scan``.
- Filtering: ``language_id``, ``quality_rules`` and ``quality_classifier``.
- Dataset assembly: ``mixing`` and ``chat``.

*Documents* are DataFrames with an integer ``doc_id`` and a ``text`` column. Operators preserve all
other columns, except that an output column overwrites an input column of the same name. Nothing
else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
