"""Tarn: Spark jobs for managing a data lake and analyzing its underlying clusters."""

import sys

from pyspark import cloudpickle

# Pickle by value so the few Python functions that run on executors are serialized with their
# tasks. The package then only needs to be importable on the driver.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
