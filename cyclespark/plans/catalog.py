"""Registry of all predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from cyclespark.plans import (
    events,
    exploration,
    features,
    loading,
    risk,
    status,
    streams,
)

QUERY_MODULES = (loading, status, events, exploration, features, risk, streams)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in QUERY_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
