"""Reconcile a manager's fixed-income books with its custodian's daily files on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle task functions and their helpers by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
