"""Quality metrics for the conversion service, computed from its recorded replies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    lit,
    percentile_approx,
    struct,
    when,
)

from gridfence.converters.base import NULL_COORDINATE, succeeded
from gridfence.converters.recorded import first_accepted_replies
from gridfence.functions.boxes import BoundingBox
from gridfence.functions.clock import utc_date
from gridfence.functions.grid import (
    PAIR_COLUMNS,
    SQUARE_COLUMNS,
    has_pair,
    on_grid,
    square_origin,
)
from gridfence.functions.positions import POSITION_COLUMNS, great_circle_m
from gridfence.functions.projection import with_wgs84
from gridfence.functions.replies import HTTP_ERROR, NO_REPLY, is_error_status
from gridfence.operators.pending import missing_captures
from gridfence.operators.sequence import with_row_numbers
from gridfence.operators.skew import lookup_join
from gridfence.sources.scratch import materialize


def failure_impact(
    groups: DataFrame, devices: DataFrame, captures: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Count a run's failed pairs, and the captures and groups they affect, by failure reason."""
    failed = materialize(
        outcomes.filter(~succeeded()).select(
            *PAIR_COLUMNS, col("error").alias("reason")
        )
    )
    missing_counts = materialize(
        missing_captures(captures).groupBy(*PAIR_COLUMNS, "device_id").count()
    )
    # Null join keys never match, but a pair with a null coordinate always fails as NULL_COORDINATE.
    reason = when(has_pair(), col("reason")).otherwise(NULL_COORDINATE)
    affected = (
        lookup_join(missing_counts, failed, PAIR_COLUMNS, "left")
        .groupBy(reason.alias("reason"), "device_id")
        .agg(F.sum("count").alias("count"))
        .join(devices, "device_id", "left")
        .groupBy("reason", "group_id")
        .agg(F.sum("count").alias("count"))
        .join(groups.select("group_id", lit(True).alias("known")), "group_id", "left")
        .groupBy("reason")
        .agg(
            F.sum("count").alias("missing_captures"),
            count("known").alias("groups_affected"),
        )
    )
    return (
        failed.groupBy("reason")
        .agg(count("*").alias("failed_pairs"))
        .join(affected, "reason")
    )


def agreement_by_square(
    replies: DataFrame, box: BoundingBox, far_m: float = 25
) -> DataFrame:
    """Summarise the distance between service and local converter positions per 100 km square.

    The exact median is selected by rank, since Spark's built-in median would hold all of a
    square's values in memory.
    """
    accepted = first_accepted_replies(replies.filter(on_grid())).select(
        *PAIR_COLUMNS,
        struct(*POSITION_COLUMNS).alias("remote"),
        box.holds().alias("remote_inside"),
    )
    distances = materialize(
        with_wgs84(accepted).select(
            *square_origin(),
            *PAIR_COLUMNS,
            great_circle_m(col("remote"), struct(*POSITION_COLUMNS)).alias("gap"),
            (col("remote_inside") != box.holds()).alias("disagrees"),
        )
    )
    square_stats = distances.groupBy(*SQUARE_COLUMNS).agg(
        count("*").alias("pair_count"),
        F.max("gap").alias("max_gap_m"),
        count_if(col("gap") > far_m).alias("far_pairs"),
        count_if("disagrees").alias("box_disagreements"),
    )
    # The grid has 112 squares, which bounds the broadcast size.
    return (
        with_row_numbers(distances, SQUARE_COLUMNS, ["gap", *PAIR_COLUMNS])
        .join(broadcast(square_stats), SQUARE_COLUMNS)
        .filter(F.abs(2 * col("row_no") - col("pair_count") - 1) <= 1)
        .groupBy(*square_stats.columns)
        .agg(avg("gap").alias("median_gap_m"))
        .select(
            *SQUARE_COLUMNS,
            "pair_count",
            "median_gap_m",
            "max_gap_m",
            "far_pairs",
            "box_disagreements",
        )
    )


def daily_latency(replies: DataFrame) -> DataFrame:
    """Compute latency percentiles per UTC date and reply kind, within 0.01% of the true rank."""
    percentiles = (50, 90, 99)
    reply_kind = (
        when(col("http_status").isNull(), NO_REPLY)
        .when(is_error_status(), HTTP_ERROR)
        .otherwise("answered")
    )
    quantiles = percentile_approx(
        "elapsed_ms", [percentile / 100 for percentile in percentiles]
    )
    return (
        replies.filter(col("elapsed_ms").isNotNull())
        .groupBy(
            utc_date("requested_at").alias("request_date"),
            reply_kind.alias("reply_kind"),
        )
        .agg(
            count("*").alias("reply_count"),
            *[
                quantiles[i].alias(f"p{percentile}_ms")
                for i, percentile in enumerate(percentiles)
            ],
            F.max("elapsed_ms").alias("max_ms"),
        )
    )
