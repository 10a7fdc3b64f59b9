"""Ship task-side Python code by value.

Functions run inside Spark tasks (pandas functions over Arrow batches) are
serialized by value, so executors do not need this package installed.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
