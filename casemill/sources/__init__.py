"""Readers and writers for page directories, remote endpoints, CSV files and stored tables."""

import sys

from pyspark import cloudpickle

# Pickle by value so that the few functions that run in tasks work without installing the package on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
