"""Job registry. A job is any public function in these modules whose first parameters are ``spark`` and ``source``."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from shelfcast.plans import (
    accuracy,
    allocation,
    demand,
    drafts,
    features,
    forecasting,
    loading,
    quality,
    replenishment,
    reports,
    revisions,
    serving,
    shelves,
    warehouse,
)
from shelfcast.streaming import allocation as live_allocation
from shelfcast.streaming import forecasts, retraining, sales

BATCH_MODULES = (
    *(loading, quality, features, forecasting, serving, accuracy, demand),
    *(allocation, shelves, drafts, replenishment, reports, revisions, warehouse),
)
STREAM_MODULES = (sales, forecasts, live_allocation, retraining)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (*BATCH_MODULES, *STREAM_MODULES)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
}
