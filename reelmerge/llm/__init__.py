"""Operators that prepare text for training language models. Nothing else in the library imports them.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Operators that return documents
pass other columns through, except that output columns overwrite input columns of the same name.
"""

from pyspark import cloudpickle

import reelmerge

# Pickle task code by value so the library does not need to be installed on executors.
cloudpickle.register_pickle_by_value(reelmerge)
