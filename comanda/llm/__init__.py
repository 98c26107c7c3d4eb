"""Operators that prepare text corpora for language-model training.

Every operator takes and returns Spark DataFrames. Text columns may hold NULL,
empty or very long values; each module states what it returns for them.
"""

import sys

from pyspark import cloudpickle

# Functions that run on executors travel with the job, so executors need not
# have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
