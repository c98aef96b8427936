"""Find the captures and pairs that still need enrichment."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, lit, when

from gridfence.functions.grid import PAIR_COLUMNS, on_grid
from gridfence.functions.positions import POSITION_COLUMNS, is_position_missing
from gridfence.operators.skew import fits_broadcast


def absent_position_columns(captures: DataFrame) -> list[str]:
    """Return the position columns missing from the schema, latitude first."""
    existing_columns = {name.lower() for name in captures.columns}
    return [name for name in POSITION_COLUMNS if name not in existing_columns]


def with_position_columns(captures: DataFrame) -> DataFrame:
    """Append each missing position column as a null double, leaving existing columns unchanged."""
    null_columns = [
        lit(None).cast("double").alias(name)
        for name in absent_position_columns(captures)
    ]
    return captures.select("*", *null_columns)


def missing_captures(captures: DataFrame) -> DataFrame:
    """Return the captures with a null latitude or longitude."""
    return captures.filter(is_position_missing())


def count_missing_positions(captures: DataFrame) -> DataFrame:
    """Return one row with the number of captures that lack a position."""
    return missing_captures(captures).agg(count("*").alias("missing_captures"))


def distinct_pending_pairs(captures: DataFrame) -> DataFrame:
    """Return `pending_pairs` without the counts, which avoids scanning enriched captures."""
    return missing_captures(captures).select(*PAIR_COLUMNS).distinct()


def count_missing_by_pair(captures: DataFrame) -> DataFrame:
    """Count the `missing_captures` per pending pair, without scanning enriched captures."""
    return (
        missing_captures(captures)
        .groupBy(*PAIR_COLUMNS)
        .agg(count("*").alias("missing_captures"))
    )


def pending_pairs(captures: DataFrame) -> DataFrame:
    """Return each pair that has a capture without a position, with its missing and total counts.

    Pairs with a null coordinate are included, so that a run can report them as failures.
    """
    return _counts_by_pair(captures).filter(col("missing_captures") > 0)


def with_capture_count(pairs: DataFrame, captures: DataFrame) -> DataFrame:
    """Add `capture_count` to `pairs`, which must be distinct. Pairs without captures are dropped."""
    capture_count = count("*").alias("capture_count")
    if fits_broadcast(pairs):
        matched_captures = captures.select(*PAIR_COLUMNS).join(
            broadcast(pairs), PAIR_COLUMNS
        )
        return matched_captures.groupBy(*pairs.columns).agg(capture_count)
    return pairs.join(captures.groupBy(*PAIR_COLUMNS).agg(capture_count), PAIR_COLUMNS)


def size_next_run(captures: DataFrame) -> DataFrame:
    """Return a one-row dry-run summary of enrichment with the local converter."""
    missing = col("missing_captures")
    total = col("capture_count")
    is_convertible = (missing > 0) & on_grid()
    return (
        _counts_by_pair(captures)
        .agg(
            F.sum(total).alias("capture_count"),
            F.sum(missing).alias("missing_captures"),
            count_if(missing > 0).alias("pending_pairs"),
            count_if(is_convertible).alias("convertible_pairs"),
            F.sum(when(is_convertible, total)).alias("captures_to_update"),
            F.sum(when(is_convertible, total - missing)).alias("filled_overwritten"),
        )
        .fillna(0)
        .withColumn("calls_saved", missing - col("pending_pairs"))
    )


def _counts_by_pair(captures: DataFrame) -> DataFrame:
    return captures.groupBy(*PAIR_COLUMNS).agg(
        count_if(is_position_missing()).alias("missing_captures"),
        count("*").alias("capture_count"),
    )
