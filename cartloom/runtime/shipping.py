"""Ship task code to executors that don't have this package installed."""

import sys
from collections.abc import Callable

from pyspark import cloudpickle


def runs_in_tasks(function: Callable) -> Callable:
    """Register ``function``'s module for pickling by value, so its code ships with each task."""
    cloudpickle.register_pickle_by_value(sys.modules[function.__module__])
    return function
