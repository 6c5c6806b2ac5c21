"""Tallyhouse: Spark jobs for the analytics warehouse of a subscription web product."""

import sys

from pyspark import cloudpickle

# Pickle the Arrow helpers by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
