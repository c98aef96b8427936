"""Column expression helpers for operators that use only built-in Spark functions."""

import json
import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    from_json,
    length,
    lit,
    lower,
    octet_length,
    sequence,
    size,
    transform,
    translate,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if nested lambdas use it per element."""
    return transform(array(value), body)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an array's inclusive prefix scan with an associative function, e.g. a running sum.

    The stride doubles on each pass (Hillis-Steele), so n elements take O(n log n) work. Appending
    to the result one element at a time would copy it n times.
    """

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(items: Column) -> Column:
        passes = sequence(lit(0), length(F.bin(size(items))) - 1)
        return aggregate(
            transform(passes, lambda n: F.pow(2, n).cast("int")), items, scan_step
        )

    return let(values, scan)


def ascii_lower(text: Column) -> Column:
    """Lowercase only the letters A-Z, with a fast path for pure ASCII text."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def array_literal(values: list, data_type: str) -> Column:
    """Build one `data_type` literal from a long list. `lit` would create one per element."""
    return from_json(lit(json.dumps(values)), data_type)
