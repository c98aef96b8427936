"""Parse loosely formatted text exports into typed columns, without failing on malformed lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    size,
    split,
    substring_index,
    trim,
    when,
)

from gridfence.functions.barrier import pushdown_barrier
from gridfence.operators.skew import lookup_join
from gridfence.sources.scratch import materialize

LOADED = "loaded"

# The regex for each field. Eighteen digits always fit a bigint; fractions are truncated.
_ID_PATTERN = r"[+-]?[0-9]{1,18}"
_COORDINATE_PATTERN = rf"{_ID_PATTERN}(\.[0-9]++)?"
FIELD_PATTERNS = {
    "capture_id": _ID_PATTERN,
    "device_id": _ID_PATTERN,
    "easting": _COORDINATE_PATTERN,
    "northing": _COORDINATE_PATTERN,
}

FIELDS = list(FIELD_PATTERNS)
HEADER = ",".join(FIELDS)

_VALID_LINE_PATTERN = (
    r"\A"
    + ",".join(f" *+({pattern})? *+" for pattern in FIELD_PATTERNS.values())
    + r"\z"
)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add an `outcome` and the typed capture fields to each line that isn't blank or a header.

    The outcome is 'field_count', 'no_id', 'bad_number' or 'loaded'. Fields are null unless loaded.
    """
    line, fields = col("line"), col("_fields")
    raw_fields = {name: trim(get(fields, index)) for index, name in enumerate(FIELDS)}
    outcome = (
        when(size(fields) != len(FIELDS), "field_count")
        .when(raw_fields["capture_id"] == "", "no_id")
        .when(~line.rlike(_VALID_LINE_PATTERN), "bad_number")
        .otherwise(LOADED)
    )
    typed_fields = {
        name: when(
            col("outcome") == LOADED, substring_index(field, ".", 1).try_cast("long")
        )
        for name, field in raw_fields.items()
    }
    return (
        lines.filter(~line.isin("", HEADER))
        .withColumn("_fields", split(line, ",", len(FIELDS) + 1))
        .withColumn("outcome", outcome)
        .select(
            *lines.columns, pushdown_barrier(outcome=col("outcome"), **typed_fields)
        )
    )


def mark_repeated_ids(parsed: DataFrame, existing_captures: DataFrame) -> DataFrame:
    """Set the outcome to 'repeated_id' where an earlier line or load has the same capture id."""
    incoming_ids = parsed.filter(col("outcome") == LOADED).select(
        "capture_id", "line_id"
    )
    # Existing captures get a null `line_id`, so every new line with their id is marked a duplicate.
    duplicate_ids = materialize(
        incoming_ids.unionByName(
            existing_captures.select("capture_id"), allowMissingColumns=True
        )
        .groupBy("capture_id")
        .agg(
            count("*").alias("_claims"),
            when(count("line_id") == count("*"), F.min("line_id")).alias("_winner"),
        )
        .filter(col("_claims") > 1)
    )
    is_duplicate = col("_claims").isNotNull() & ~col("line_id").eqNullSafe(
        col("_winner")
    )
    return (
        lookup_join(parsed, duplicate_ids, ["capture_id"], "left")
        .withColumn(
            "outcome", when(is_duplicate, "repeated_id").otherwise(col("outcome"))
        )
        .select(*parsed.columns)
    )
