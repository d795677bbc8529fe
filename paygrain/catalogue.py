"""Registry of built-in queries, each of which takes a SparkSession and a data directory."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from paygrain.analysis import queries as analysis
from paygrain.learning import queries as learning
from paygrain.plans import queries as plans
from paygrain.quality import queries as quality
from paygrain.streaming import queries as streaming


def queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of each package's `queries` module, keyed by name."""
    return {
        name: member
        for module in (plans, quality, analysis, streaming, learning)
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
