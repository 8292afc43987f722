"""Prepare a text corpus for model training: scanning, deduplication, filtering, mixing, sharding and archiving.

Documents are DataFrames with an integer ``doc_id`` and a ``text``. Nothing else in stoplake depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's helpers by value so executors do not need stoplake installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
