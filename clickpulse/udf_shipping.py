"""Ship this package's Python task functions to executors by value.

The few operators that run Python inside tasks (``mapInPandas``, ``applyInPandasWithState``)
would otherwise be pickled as references to ``clickpulse`` modules, which executors can only
resolve if the package is installed there. Registering the package with cloudpickle sends
the functions' code with the task instead.
"""

from __future__ import annotations

from pyspark import cloudpickle

import clickpulse

_registered = False


def ship_by_value() -> None:
    global _registered
    if not _registered:
        cloudpickle.register_pickle_by_value(clickpulse)
        _registered = True
