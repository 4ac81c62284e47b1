"""Predefined queries over a folder of exported tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame; additional keyword arguments
configure it. Queries that write accept a ``target`` folder and default to a scratch folder.
Streaming queries process the entire exported feed and return the job's published output.

Where a query has an exact result, the constant after the function holds a reference
implementation in plain DuckDB SQL, not optimized for scale. The tests compare the two.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tickloom.plans import (
    candles,
    changes,
    drawdown,
    feeds,
    learning,
    live_changes,
    live_feeds,
    live_prices,
    statistics,
    upkeep,
    views,
)

MODULES = (
    views,
    candles,
    drawdown,
    statistics,
    feeds,
    changes,
    upkeep,
    live_feeds,
    live_prices,
    live_changes,
    learning,
)


def catalog() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions, keyed by name."""
    return {
        name: member
        for module in MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
