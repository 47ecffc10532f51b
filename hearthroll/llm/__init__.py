"""Text corpus preparation for language model training: filtering, deduplication, scoring, search and mixing.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. They read no other columns
unless documented, so extra columns may have any name. Nothing else in Hearthroll depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
