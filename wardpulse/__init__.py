"""Sustained-condition monitoring of vital signs on Apache Spark."""

import sys

from pyspark import cloudpickle

from wardpulse.settings import CATCH_UP, HIGH_HEART_RATE, LIVE, Condition, Pace

# Pickle the few Python functions that run inside tasks by value, so executors do not need
# this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["CATCH_UP", "HIGH_HEART_RATE", "LIVE", "Condition", "Pace"]
