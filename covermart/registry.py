"""The named queries: every public function of a ``queries`` module, taking a session and the tables.

The tables are a folder of Parquet files or, except for the streams, any ``Sources``.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from covermart.jobs import queries as jobs
from covermart.models import queries as models
from covermart.plans.audits import queries as audits
from covermart.plans.contracts import queries as contracts
from covermart.plans.facts import queries as facts
from covermart.plans.features import queries as features
from covermart.plans.identity import queries as identity
from covermart.plans.portfolio import queries as portfolio
from covermart.streaming import queries as streaming

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        jobs,
        contracts,
        identity,
        facts,
        features,
        audits,
        portfolio,
        streaming,
        models,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
