"""Batch jobs. Each reads from a warehouse, writes to it atomically, and is safe to rerun."""

import functools
from collections.abc import Callable

from gridfence.sources.scratch import scratch_scope
from gridfence.sources.warehouse import Warehouse

SUCCESS = 0
FAILURE = 1
BAD_USAGE = 2


def with_own_scratch(job: Callable) -> Callable:
    """Decorate a job to clean up its scratch data on exit. It must take a warehouse first."""

    @functools.wraps(job)
    def wrapper(warehouse: Warehouse, *args, **kwargs):
        with scratch_scope(warehouse.spark):
            return job(warehouse, *args, **kwargs)

    return wrapper
