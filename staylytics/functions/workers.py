"""Serialization of Python helpers for use on executors."""

import sys
from collections.abc import Callable

from pyspark import cloudpickle


def make_self_contained(func: Callable) -> Callable:
    """Register `func`'s module for pickling by value, so executors do not need this package installed.

    The function may depend only on its own module and libraries that PySpark itself requires.
    """
    cloudpickle.register_pickle_by_value(sys.modules[func.__module__])
    return func
