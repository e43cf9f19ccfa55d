"""Prepare a text corpus for language model training: filter, deduplicate, mix and pack it.

Every operator takes a DataFrame with an integer ``doc_id`` and a string ``text``. Null text is treated
as empty, and additional columns never interfere with an operator, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
