"""Operators for preparing language-model training data: scoring, filtering, deduplication, extraction and packing."""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors with their code, so that only the driver needs it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
