"""Spark jobs that turn stored election result pages into tables, reports and models."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle task-side helpers by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
