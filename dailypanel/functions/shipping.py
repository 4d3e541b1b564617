"""Making the library's Python functions runnable on executors.

Pandas functions handed to ``applyInPandas`` or ``foreachBatch`` are
pickled on the driver and unpickled in Python workers. When the package is
installed on every executor (the usual deployment, or ``--py-files``),
that needs nothing. When it is not, workers cannot import it, so the
package's functions are pickled by value instead: their code travels with
the task.
"""

from __future__ import annotations

import importlib.util
import sys

_PACKAGE = __name__.split(".")[0]


def pickle_package_by_value() -> None:
    """Pickle this package's functions by value unless it is importable by
    workers from an installed location (site-packages)."""
    from pyspark import cloudpickle

    spec = importlib.util.find_spec(_PACKAGE)
    origin = (spec.origin or "") if spec else ""
    if "site-packages" in origin or "dist-packages" in origin:
        return
    cloudpickle.register_pickle_by_value(sys.modules[_PACKAGE])
