"""Operators that prepare a text corpus for training language models.

Unless otherwise noted, the input documents are a DataFrame with ``doc_id`` and ``text``. Extra
columns may have any name: they are ignored, or passed through by functions that return the
documents themselves. Intermediate results are written to ``spark.checkpoint.dir`` and survive
executor loss.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with task closures, so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
