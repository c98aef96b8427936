"""Lexical context patterns: the words around a slot in a text, with `_` marking the slot.

Each slot has four patterns: the previous word, the previous two words, the next word, and one word
on each side. Patterns are lowercased and keep up to four separator characters, as in "tel.: _".
"""

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_repeat,
    arrays_zip,
    broadcast,
    col,
    concat,
    count,
    explode,
    inline,
    lit,
    lower,
    monotonically_increasing_id,
    pmod,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    size,
    split,
    struct,
    xxhash64,
)

from gridfence.llm.expressions import let
from gridfence.operators.skew import fits_broadcast, lookup_join
from gridfence.sources.scratch import materialize

_WORD_PATTERN = r"\p{L}++"
_GAP_PATTERN = r"[^\p{L}\p{N}]{0,4}"
# The last bound is the number of hash buckets; each wave scans the buckets between two bounds.
# Each wave doubles the fraction scanned, so a pattern is pruned soon after it exceeds its limit.
_WAVE_BOUNDS = (0, 1, 2, 4, 8)
_PATTERN_NO_COLUMN = "_pattern_no"


def context_patterns(before: Column, after: Column) -> Column:
    """Return the patterns for the slot between `before` and `after`, where context words exist."""
    prefix = regexp_substr(
        _normalise_text(before), lit(rf"{_WORD_PATTERN}{_GAP_PATTERN}\z")
    )
    two_word_prefix = regexp_substr(
        _normalise_text(before), lit(rf"(?:{_WORD_PATTERN}{_GAP_PATTERN}){{2}}\z")
    )
    suffix = regexp_substr(
        _normalise_text(after), lit(rf"\A{_GAP_PATTERN}{_WORD_PATTERN}")
    )
    return array_compact(_build_patterns(prefix, two_word_prefix, suffix))


def count_plain_uses(
    texts: DataFrame,
    patterns: DataFrame,
    limit: Column | None = None,
    text_expr: Column | None = None,
) -> DataFrame:
    """Add `plain_uses`, the number of distinct words matched, to rows of distinct patterns.

    Patterns that exceed their `limit` are dropped; the rest get an exact count over all texts.
    Texts are scanned in waves of increasing size. Counts never decrease, so a pattern that exceeds
    its limit in one wave is pruned from later ones.

    `text_expr`, if given, is searched instead of the `text` column. Tasks deduplicate before
    shuffling by pattern and word, so skewed patterns are safe. If the patterns can be broadcast,
    words are shuffled with a numeric pattern id instead of the pattern string.
    """
    bucket = pmod(xxhash64("text"), lit(_WAVE_BOUNDS[-1]))
    text = col("text") if text_expr is None else text_expr.alias("text")
    within_limit = lit(True) if limit is None else col("plain_uses") <= limit
    distinct_uses, join_key = None, "pattern"
    patterns_with_ids = patterns.withColumn(
        _PATTERN_NO_COLUMN, monotonically_increasing_id()
    )
    if fits_broadcast(patterns_with_ids.select("pattern", _PATTERN_NO_COLUMN)):
        # Materialize so that the generated ids are stable across waves.
        patterns = materialize(patterns_with_ids)
        join_key = _PATTERN_NO_COLUMN
    for start, end in itertools.pairwise(_WAVE_BOUNDS):
        uses = _pattern_uses(
            texts.filter(bucket.between(start, end - 1)).select(text), patterns
        )
        if distinct_uses is not None:
            uses = uses.union(
                lookup_join(
                    distinct_uses, patterns.select(join_key), [join_key], "left_semi"
                )
            )
        distinct_uses = (
            uses.distinct() if end == _WAVE_BOUNDS[-1] else materialize(uses.distinct())
        )
        counts = distinct_uses.groupBy(join_key).agg(count("word").alias("plain_uses"))
        patterns_with_counts = patterns.drop("plain_uses").join(
            counts.hint("merge"), join_key, "left"
        )
        patterns = materialize(
            patterns_with_counts.fillna(0, ["plain_uses"]).filter(within_limit)
        )
        if patterns.isEmpty():
            break
    return patterns.drop(_PATTERN_NO_COLUMN)


def _pattern_uses(texts: DataFrame, patterns: DataFrame) -> DataFrame:
    """Return (pattern or pattern id, word) rows, filtered to `patterns` if it can be broadcast."""
    prefix = concat("word_before", "gap_before")
    two_word_prefix = concat("earlier_word", "earlier_gap", prefix)
    word_patterns = _build_patterns(
        prefix, two_word_prefix, concat("gap_after", "word_after")
    )
    contexts = texts.select(inline(let(_normalise_text(col("text")), _word_contexts)))
    uses = contexts.select(explode(word_patterns).alias("pattern"), "word")
    if _PATTERN_NO_COLUMN in patterns.columns:
        pattern_ids = broadcast(patterns.select("pattern", _PATTERN_NO_COLUMN))
        return uses.join(pattern_ids, "pattern").select(_PATTERN_NO_COLUMN, "word")
    target_patterns = patterns.select("pattern")
    if fits_broadcast(target_patterns):
        return uses.join(broadcast(target_patterns), "pattern", "left_semi")
    return uses


def _normalise_text(text: Column) -> Column:
    """Lowercase the text and collapse each run of whitespace to a single space."""
    return regexp_replace(lower(text), r"\s{2,}+|[\t-\r]", " ")


def _build_patterns(prefix: Column, two_word_prefix: Column, suffix: Column) -> Column:
    slot = lit("_")
    contexts = [
        (prefix, slot),
        (two_word_prefix, slot),
        (slot, suffix),
        (prefix, slot, suffix),
    ]
    return array(*[concat(*parts) for parts in contexts])


def _word_contexts(text: Column) -> Column:
    """Return each word with its surrounding words and separators, null-padded at both ends."""

    def zip_contexts(parts: Column) -> Column:
        def shift(name: str, offset: int) -> Column:
            return F.slice(parts[name], 3 + offset, size(parts["words"]) - 2)

        return arrays_zip(
            shift("words", -2).alias("earlier_word"),
            shift("gaps", -1).alias("earlier_gap"),
            shift("words", -1).alias("word_before"),
            shift("gaps", 0).alias("gap_before"),
            shift("words", 0).alias("word"),
            shift("gaps", 1).alias("gap_after"),
            shift("words", 1).alias("word_after"),
        )

    padding = array_repeat(lit(None).cast("string"), 2)
    words = concat(padding, regexp_extract_all(text, lit(_WORD_PATTERN), 0))
    gaps = concat(padding, split(text, _WORD_PATTERN))
    return let(struct(words.alias("words"), gaps.alias("gaps")), zip_contexts)
