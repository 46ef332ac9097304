"""Make worker-side Python code importable on executors without installing the package."""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    """Pickle the functions of ``module_name`` by value when Spark sends them to workers.

    Modules that define UDFs or grouped-map functions call this at import, so an
    executor runs them with nothing but PySpark, pandas and PyArrow installed.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
