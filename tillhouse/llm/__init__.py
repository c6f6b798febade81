"""Operators that turn raw documents into training data for language models: filter, deduplicate, tokenize, pack."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
