"""Registry of jobs by name, for the CLI and schedulers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from askmill.plans import (
    engagement,
    estimates,
    feeds,
    imports,
    integrity,
    learning,
    loading,
    lookups,
    maintenance,
    network,
    relationships,
    reports,
    saves,
    threads,
)
from askmill.streaming import engagement as live_engagement
from askmill.streaming import lookups as live_lookups
from askmill.streaming import writes as live_writes

_MODULES = (
    loading,
    lookups,
    relationships,
    engagement,
    reports,
    threads,
    network,
    estimates,
    learning,
    integrity,
    imports,
    saves,
    feeds,
    maintenance,
    live_writes,
    live_engagement,
    live_lookups,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(module, name) for module in _MODULES for name in module.__all__
}
