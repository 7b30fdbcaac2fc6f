"""Registry of queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from liftlab.plans import (
    campaign,
    coupons,
    customers,
    design,
    estimates,
    loads,
    models,
    orders,
    quality,
    streams,
    verdicts,
)

QUERY_MODULES = (
    orders,
    verdicts,
    campaign,
    coupons,
    design,
    customers,
    quality,
    loads,
    streams,
    estimates,
    models,
)


def _is_query(member: object) -> bool:
    if not inspect.isfunction(member):
        return False
    parameters = inspect.signature(member).parameters.values()
    return [p.name for p in parameters if p.default is p.empty] == ["spark", "data_dir"]


QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in QUERY_MODULES
    for name, member in vars(module).items()
    if _is_query(member)
}
