"""Send the Python functions of grouped passes to executors by value.

Functions handed to ``applyInPandas`` or ``mapInPandas`` are normally
pickled by reference, which needs this package installed on every
executor. Modules that define such functions register here, so their code
travels inside the job and a cluster needs no separate install.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
