"""Text corpus preprocessing for language-model training: filtering, deduplication, counting and packing.

Operators take a DataFrame with an integer ``doc_id`` and a string ``text``. Nothing else in the
library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party dependencies but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
