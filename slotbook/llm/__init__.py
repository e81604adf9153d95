"""Text preprocessing operators for LLM training. The rest of slotbook does not depend on them.

Documents are rows with ``doc_id`` (an integer) and ``text``. Each operator reads only the columns
it specifies, so additional columns can have any name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
