"""Event-time windows, watermarks and early results for Spark tables and streams."""

import sys

from pyspark import cloudpickle

# Pickle the few functions that run inside tasks by value, so the package does not need to be
# installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
