"""Overdue-debt tracking and file change detection for many companies, on Apache Spark."""

import sys

from pyspark import cloudpickle

from duewatch.rules import OverdueRule, Pacing

__all__ = ["OverdueRule", "Pacing"]

# Pickle by value so helpers are serialized with their tasks and executors don't need the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
