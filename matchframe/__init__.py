"""Basketball data on Spark: ingest feeds, clean box scores, derive features and train models."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle the few Python functions that run in tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
