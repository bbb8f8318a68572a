"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from trackframe.plans import (
    builds,
    ingest,
    land_use,
    learning,
    live,
    maintenance,
    maps,
    movement,
    natal,
    roosting,
    sociality,
    tracks,
)

_MODULES = (
    ingest,
    tracks,
    roosting,
    natal,
    movement,
    land_use,
    sociality,
    maps,
    builds,
    maintenance,
    live,
    learning,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and list(inspect.signature(function).parameters)[:2] == ["spark", "input_dir"]
    and inspect.signature(function).return_annotation is DataFrame
}
