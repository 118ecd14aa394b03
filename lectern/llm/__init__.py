"""Text preprocessing for language-model training: deduplication, filtering, scanning and packing.

The operators take a DataFrame with the columns ``doc_id`` and ``text``. :mod:`.documents` defines
their shared handling of nulls, duplicate rows and extra columns, and :mod:`.jobs`
connects them to stored tables. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
