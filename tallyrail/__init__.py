"""Spark jobs for a payments warehouse and the SQL assistant that answers questions about it."""

import sys

from pyspark import cloudpickle

# Serialize the helpers that run in Python workers by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
