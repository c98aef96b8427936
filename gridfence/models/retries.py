"""Predict whether the retry of a failed request will succeed.

The model is a table of success rates over a hierarchy of failure features. Each rate is smoothed
towards its parent level's rate, more strongly for smaller samples. Pairs are hashed into folds,
and each fold is scored with out-of-fold rates to prevent target leakage. The number of earlier
requests for a pair is one of the features, in buckets that double in width.
"""

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    least,
    length,
    lit,
    struct,
    try_divide,
    var_pop,
    when,
)

from gridfence.functions.grid import PAIR_COLUMNS, on_grid
from gridfence.functions.replies import OK, is_accepted, with_outcome
from gridfence.operators.sequence import with_row_numbers
from gridfence.operators.skew import HotKeys, hash_bucket, lookup_join
from gridfence.sources.scratch import materialize

log = logging.getLogger(__name__)

# The features that each level of the hierarchy adds to its parent's.
_FEATURE_LEVELS = (
    ["outcome"],
    ["status"],
    ["on_grid", "same_as_before"],
    ["request_band"],
)
_FEATURES = [feature for level in _FEATURE_LEVELS for feature in level]
_COUNT_COLUMNS = ["successes", "cases"]
_NUM_FOLDS = 10
_PRIOR_CASES = 20


def retry_chances(replies: DataFrame) -> DataFrame:
    """Return each failed reply with `next_ok` (null if never retried) and its `probability`."""
    failures = materialize(_build_failure_examples(replies))
    keys = ["fold", *_FEATURES]
    rates = materialize(_out_of_fold_rates(_count_retry_outcomes(failures, keys)))
    scored = lookup_join(failures, rates, keys).withColumnRenamed("rate", "probability")
    log.info("mean squared error: model %s, baseline %s", *_mean_squared_errors(scored))
    return scored.select("reply_id", "outcome", "next_ok", "probability")


def _build_failure_examples(replies: DataFrame) -> DataFrame:
    """Return the failed replies with their label and point-in-time features."""
    classified = with_outcome(replies).select(
        "reply_id", *PAIR_COLUMNS, "outcome", "http_status"
    )
    reply_type = struct("outcome", "http_status")
    ordered = with_row_numbers(
        classified,
        PAIR_COLUMNS,
        ["reply_id"],
        reply_type,
        hot=HotKeys.find(replies, PAIR_COLUMNS),
    )
    # Map anything but a three-digit status to one value, to bound the size of the rate table.
    status = when(col("http_status").between(100, 999), col("http_status")).otherwise(0)
    return ordered.filter(~is_accepted()).select(
        "reply_id",
        "outcome",
        status.alias("status"),
        on_grid().alias("on_grid"),
        col("previous").eqNullSafe(reply_type).alias("same_as_before"),
        least("row_no", length(F.bin(col("row_no") - 1)) + 2).alias("request_band"),
        hash_bucket(PAIR_COLUMNS, _NUM_FOLDS).alias("fold"),
        (col("next.outcome") == OK).alias("next_ok"),
    )


def _count_retry_outcomes(failures: DataFrame, keys: list[str]) -> DataFrame:
    return failures.groupBy(*keys).agg(
        count("next_ok").alias("cases"), count_if("next_ok").alias("successes")
    )


def _smoothed_rate(prior: Column, successes: Column, cases: Column) -> Column:
    return (successes + _PRIOR_CASES * prior) / (cases + _PRIOR_CASES)


def _out_of_fold_rates(counts: DataFrame) -> DataFrame:
    """Compute the `rate` per fold and feature combination. Windows run over counts, not replies."""
    rate, features = lit(0.5), []
    for level in _FEATURE_LEVELS:
        features = [*features, *level]
        total_window, fold_window = Window.partitionBy(*features), Window.partitionBy(
            *features, "fold"
        )
        oof_counts = [
            F.sum(name).over(total_window) - F.sum(name).over(fold_window)
            for name in _COUNT_COLUMNS
        ]
        rate = _smoothed_rate(rate, *oof_counts)
    return counts.select("fold", *_FEATURES, rate.alias("rate"))


def _mean_squared_errors(scored: DataFrame) -> tuple[float | None, float | None]:
    """Return the MSE of the model and of the baseline, the raw rate per outcome and status."""
    label = col("next_ok").cast("double")
    squared_errors = scored.groupBy("outcome", "status").agg(
        count(label).alias("cases"),
        F.sum((col("probability") - label) ** 2).alias("model"),
        (var_pop(label) * count(label)).alias("plain"),
    )
    mse_columns = [
        try_divide(F.sum(name), F.sum("cases")) for name in ("model", "plain")
    ]
    return tuple(squared_errors.agg(*mse_columns).collect()[0])
