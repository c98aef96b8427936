"""Prevent an expensive expression from being evaluated more than once per row."""

from pyspark.sql import Column
from pyspark.sql.functions import array, inline_outer, struct


def pushdown_barrier(**columns: Column) -> Column:
    """Select the named columns so that no later filter is pushed below them.

    Predicate pushdown inlines a column's full definition into the filter, so a multi-step
    expression grows exponentially. Pushdown stops at a generator, so the columns are wrapped in
    one that yields exactly one row. Filters on other columns are still pushed down to the scan.
    """
    fields = [column.alias(name) for name, column in columns.items()]
    return inline_outer(array(struct(*fields)))
