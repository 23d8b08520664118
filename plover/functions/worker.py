"""Make Python functions of this package runnable on executors that do not
have the package installed.

Modules whose functions run inside Spark tasks (``mapInPandas``, RDD maps,
streaming state functions) call :func:`ship_by_value` on themselves; their
functions are then serialized with their code instead of by import path.
Such functions may only use the standard library, NumPy, pandas and PySpark.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
