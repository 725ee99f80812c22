"""Make library functions used inside Python workers importable everywhere.

Grouped-map and pandas UDF kernels are plain module functions.  Registering
their module for pickling by value sends the code with the task, so executors
need only NumPy and pandas, not an installed copy of this package.
"""

from __future__ import annotations

import types

from pyspark import cloudpickle

_registered: set[str] = set()


def ship_by_value(module: types.ModuleType) -> None:
    if module.__name__ not in _registered:
        cloudpickle.register_pickle_by_value(module)
        _registered.add(module.__name__)
