"""Build ship tracks and detect close encounters and likely collisions from AIS position reports with Apache Spark."""

import sys

from pyspark import cloudpickle

from wakeline.config import Circle, KeepRules, Thresholds

__all__ = ["Circle", "KeepRules", "Thresholds"]

# Pickle the few functions that run in Python workers by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
