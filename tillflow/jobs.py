"""Registry of the jobs available from the command line.

A job is a function that takes a SparkSession and the input data directory. Its docstring is used as
help text, and its remaining parameters become CLI options.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillflow.models import (
    departments,
    forecast,
    recommendations,
    returns,
    segments,
    suspicion,
)
from tillflow.plans import (
    demand,
    ledger,
    merges,
    messages,
    records,
    recovery,
    replay,
    rewards,
    security,
)
from tillflow.streaming import (
    aggregates,
    deduplication,
    flows,
    journeys,
    topics,
    watchlist,
)

Job = Callable[..., DataFrame]

_STREAMING_MODULES = (topics, flows, deduplication, aggregates, journeys, watchlist)
_BATCH_MODULES = (
    messages,
    records,
    recovery,
    replay,
    merges,
    ledger,
    rewards,
    security,
    demand,
)
_MODEL_MODULES = (departments, suspicion, segments, recommendations, forecast, returns)


def _is_job(member: object) -> bool:
    return (
        inspect.isfunction(member)
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
        and not member.__name__.startswith("_")
    )


JOBS: dict[str, Job] = {
    name: member
    for module in (*_STREAMING_MODULES, *_BATCH_MODULES, *_MODEL_MODULES)
    for name, member in vars(module).items()
    if _is_job(member) and member.__module__ == module.__name__
}
