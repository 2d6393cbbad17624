"""Text corpus preparation for LLM training: filtering, deduplication, packing, archiving, search.

Nothing else in the library depends on this package. Its task code is pickled by value and shipped
with each job, so executors need numpy, pandas, pyarrow and zstandard, but not the library itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
