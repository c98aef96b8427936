"""Skew-tolerant row numbering and lag/lead within groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
    zeroifnull,
)

from gridfence.operators.skew import HotKeys
from gridfence.sources.scratch import materialize

_UNSPLIT_SLICE = -1
_PARTITION_KEYS = ["_group", "_slice"]


def with_row_numbers(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    adjacent: Column | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add a 1-based `row_no` within each group, sorted by `order_by`, which must have no ties.

    If `adjacent` is given, also add its lag and lead as `previous` and `next`, which are null at
    group boundaries. The expression itself must never be null.

    A plain window sorts a whole group in one task. To avoid that, hot groups are range-partitioned
    into slices, windowed separately, and corrected using a table of slice boundaries. Pass `hot`
    if group sizes can be computed more cheaply than by scanning `df`.
    """
    hot = HotKeys.find(df, group_by) if hot is None else hot
    value = lit(True) if adjacent is None else adjacent
    if hot:
        numbered = _apply_sliced_window(df, group_by, order_by, value, hot).drop(
            *_PARTITION_KEYS
        )
    else:
        numbered = _apply_window(df, group_by, order_by, value)
    return numbered.drop("previous", "next") if adjacent is None else numbered


def with_run_numbers(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    adjacent: Column,
    starts_run: Column,
) -> DataFrame:
    """Add the `with_row_numbers` columns and a 1-based `run_no` for the runs within each group.

    A run starts at a group's first row and wherever `starts_run`, which may reference `previous`,
    is true. The running count reuses the row numbering's shuffle and sort. Only hot groups need a
    second window, to compute each slice's run offset.
    """
    hot = HotKeys.find(df, group_by)
    run_count = count_if(col("previous").isNull() | starts_run)

    def cumulative_run_count(*keys: str) -> Column:
        window = Window.partitionBy(*keys).orderBy(*order_by)
        return run_count.over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )

    if not hot:
        return _apply_window(df, group_by, order_by, adjacent).withColumn(
            "run_no", cumulative_run_count(*group_by)
        )
    numbered = _apply_sliced_window(df, group_by, order_by, adjacent, hot)
    runs_through_slice = F.sum("runs").over(
        Window.partitionBy("_group").orderBy("_slice")
    )
    # Only a slice's first group can start in an earlier slice, so there is at most one row per slice.
    run_offsets = (
        numbered.filter(col("_slice") != _UNSPLIT_SLICE)
        .groupBy(*_PARTITION_KEYS)
        .agg(run_count.alias("runs"))
        .select(
            *_PARTITION_KEYS, (runs_through_slice - col("runs")).alias("_runs_before")
        )
        .filter(col("_runs_before") > 0)
    )
    return (
        numbered.join(broadcast(run_offsets), _PARTITION_KEYS, "left")
        .withColumn(
            "run_no",
            cumulative_run_count(*group_by, "_slice") + zeroifnull("_runs_before"),
        )
        .drop(*_PARTITION_KEYS, "_runs_before")
    )


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str | Column],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return each group's first `n` rows by `order_by`, with a 1-based rank in `rank_column`.

    Spark applies limits of up to 1000 in each task before the shuffle, so large groups are safe.
    """
    rank = row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(rank_column, rank).filter(col(rank_column) <= n)


def _apply_window(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], value: Column
) -> DataFrame:
    window = Window.partitionBy(*group_by).orderBy(*order_by)
    return df.withColumns(
        {
            "row_no": row_number().over(window).cast("bigint"),
            "previous": lag(value).over(window),
            "next": lead(value).over(window),
        }
    )


def _apply_sliced_window(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    hot: HotKeys,
) -> DataFrame:
    # Range boundaries are sampled, so materialize to give both consumers the same slices.
    sliced = materialize(
        df.filter(hot.is_hot())
        .repartitionByRange(sum(hot.pieces.values()), *group_by, *order_by)
        .withColumn("_slice", spark_partition_id())
    )
    unsplit = df.filter(~hot.is_hot()).withColumn("_slice", lit(_UNSPLIT_SLICE))
    windowed = _apply_window(
        sliced.unionByName(unsplit), [*group_by, "_slice"], order_by, value
    )
    # Only a slice's first and last groups can span slices, so there are at most two rows per slice.
    boundaries = broadcast(_compute_slice_boundaries(sliced, group_by, order_by, value))
    return (
        windowed.withColumn("_group", struct(*group_by))
        .join(boundaries, _PARTITION_KEYS, "left")
        .select(
            *df.columns,
            *_PARTITION_KEYS,
            (col("row_no") + coalesce("_rows_before", lit(0))).alias("row_no"),
            coalesce("previous", "_row_before").alias("previous"),
            coalesce("next", "_row_after").alias("next"),
        )
    )


def _compute_slice_boundaries(
    sliced: DataFrame, group_by: Sequence[str], order_by: Sequence[str], value: Column
) -> DataFrame:
    """Return the row offset and boundary lag/lead values for each slice of a multi-slice group."""
    slice_stats = sliced.groupBy(struct(*group_by).alias("_group"), "_slice").agg(
        count("*").alias("size"),
        min_by(value, struct(*order_by)).alias("first"),
        max_by(value, struct(*order_by)).alias("last"),
    )
    window = Window.partitionBy("_group").orderBy("_slice")
    return slice_stats.select(
        "_group",
        "_slice",
        (F.sum("size").over(window) - col("size")).alias("_rows_before"),
        lag("last").over(window).alias("_row_before"),
        lead("first").over(window).alias("_row_after"),
        lead("_slice").over(window).alias("_next_slice"),
    ).filter((col("_rows_before") > 0) | col("_next_slice").isNotNull())
