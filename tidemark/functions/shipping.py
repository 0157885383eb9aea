"""Shipping Python helpers to executors.

Modules that define pandas UDFs or partition functions register themselves here so their functions are
serialised by value; executors then need no installed copy of this package.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
