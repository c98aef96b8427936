"""String column expressions for CSV formatting and name normalisation."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    lit,
    lower,
    regexp_replace,
    replace,
    trim,
    when,
)


def csv_record(*fields: Column) -> Column:
    """Format an RFC 4180 record with minimal quoting, doubled quotes and no line terminator.

    Spark's CSV writer rewrites line breaks inside a value to match the record separator, which
    would change some group names. This expression preserves every character.
    """
    return concat_ws(",", *map(_csv_field, fields))


def _csv_field(value: Column) -> Column:
    text = coalesce(value.cast("string"), lit(""))
    quote = lit('"')
    quoted = concat(quote, replace(text, quote, lit('""')), quote)
    return when(text.rlike('[",\r\n]'), quoted).otherwise(text)


def name_key(name: Column) -> Column:
    """Normalise a name for comparison: lowercase it, then collapse and trim whitespace."""
    return trim(regexp_replace(lower(name), "[ \t\r\n]+", " "))
