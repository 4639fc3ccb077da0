"""Network traffic analytics and threat detection on Apache Spark."""

import sys

from pyspark import cloudpickle

from tapwatch.settings import DEFAULTS, Settings

# Pickle the few Python helpers used in tasks by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["DEFAULTS", "Settings"]
