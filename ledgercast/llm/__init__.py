"""Text preprocessing for language model training: extraction, filtering, deduplication, scoring and mixing.

Operators read ``doc_id`` and ``text`` (``page_id``, ``url`` and ``html`` for web pages) and ignore all other
columns, regardless of name. Filter operators preserve all input columns.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
