"""Operators that prepare web text for language-model training."""

import sys

from pyspark.cloudpickle import register_pickle_by_value

# Functions that run on executors travel with the job, so the package needs no installation there.
register_pickle_by_value(sys.modules[__name__])
