"""Ship this package's Python code to executors together with its UDFs.

Executors may not have the package installed. Registering it with cloudpickle makes
the UDFs built here serialise their helper functions by value, so Python workers can
run them without importing the package.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle

_done = False


def ship_package() -> None:
    """Serialise functions of this package by value from now on (idempotent)."""
    global _done
    if not _done:
        cloudpickle.register_pickle_by_value(sys.modules[__name__.split(".")[0]])
        _done = True
