"""Detect personal data (PII) by bootstrapping from seeds, using only built-in Spark functions.

Follows Snowball (Agichtein and Gravano, 2000). *Mentions* are candidate identifiers: tokens that
contain a digit, an @ or an underscore. Those matching a valid base format are the seeds. The words
around a mention form its *patterns*, such as "call me on _". Trust scores propagate over the
bipartite graph of patterns and distinct mentions: a pattern's confidence comes from the mentions
it matches, and high-confidence patterns identify mentions that match no known format.

In a large corpus, "the _" precedes many seeds by chance and would flag any number. Patterns that
match far more distinct plain words than distinct mentions are therefore excluded.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    exists,
    explode,
    inline,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    regexp_replace,
    size,
    struct,
    when,
)

from gridfence.llm.documents import row_key, sanitized_text, with_findings
from gridfence.llm.expressions import let
from gridfence.llm.pii_patterns import count_plain_uses, context_patterns
from gridfence.llm.pii_spans import (
    DISCOVERED_KIND,
    FORMATS,
    as_span,
    base_spans,
    sort_spans,
    is_valid,
    regex_matches_with_offsets,
    empty_spans,
    replace_spans,
)
from gridfence.operators.skew import lookup_join
from gridfence.sources.scratch import materialize

# Every base format and mention contains one of these characters, while most texts contain none.
_PREFILTER_PATTERN = "[0-9@_]"
# A mention is a sequence of digit groups, or a token containing a digit, @ or underscore.
_MENTION_PATTERN = (
    r"(?<![\p{L}\p{N}_.@%+-])(?:"
    r"[+(]?[0-9]++(?:[ ().-]{1,2}+[0-9]++(?![\p{L}_@]))++"
    r"|(?=[\p{L}.%+-]*+[0-9@_])[+@]?[\p{L}\p{N}_]++(?:[.@%+-]++[\p{L}\p{N}_]++)*+)"
)
_MENTION_LENGTH_RANGE = (6, 256)
# Mentions that are not PII unless they match a valid base format: dates, year ranges, decimals,
# version numbers and invalid IP addresses.
_COUNTER_EXAMPLE_PATTERNS = [
    r"[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T][0-9]{2})?",
    r"[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}",
    r"[12][0-9]{3}-[12][0-9]{3}",
    r"[0-9]+\.[0-9]+",
    r"v?[0-9]{1,2}\.[0-9]{1,2}\.[0-9]+",
    r"v?[0-9]+(?:\.[0-9]+){3}",
]


@dataclass(frozen=True)
class BootstrapSettings:
    """Settings for trust propagation.

    A pattern's confidence is support / (support + penalty + 1). Support is the total trust of its
    distinct mentions; the penalty is one per counter-example plus `unknown_weight` per unknown
    mention. Patterns reaching `min_confidence` (at least three seeds by default) propagate their
    confidence times `decay`, and each mention keeps its highest score. Iteration stops after
    `rounds` rounds or when no new mentions are found.

    Patterns matching over `max_plain_uses` distinct plain words per distinct mention are excluded.
    """

    rounds: int = 3
    min_confidence: float = 0.7
    unknown_weight: float = 0.25
    decay: float = 0.9
    max_plain_uses: int = 100


def find_personal_data(
    documents: DataFrame,
    seeds: DataFrame | None = None,
    bootstrap: BootstrapSettings = BootstrapSettings(),
) -> DataFrame:
    """Return each row's `doc_id`, `row_key`, fixed-format `base_spans` and all PII `spans`.

    `spans` also includes every occurrence of a discovered mention, with kind 'identifier'.
    `seeds` can supply additional known identifiers in a `value` column, which are tagged the same.

    Null and empty texts have no spans, and texts are never truncated. Null and duplicate ids pass
    through. Duplicate texts and passages count once, so they cannot cause a pattern to be accepted
    or rejected. Other columns are ignored, and empty input gives empty output.
    """
    scanned = materialize(_scan(documents))
    mentions = scanned.select("row_key", inline("mentions"))
    identifiers = discover_identifiers(documents, mentions, seeds, bootstrap).select(
        "value"
    )
    discovered_spans = materialize(
        lookup_join(mentions, identifiers, ["value"], "left_semi")
        .groupBy("row_key")
        .agg(
            collect_set(as_span(DISCOVERED_KIND)(struct("start", "end"))).alias("added")
        )
    )
    spans = sort_spans(concat("base_spans", coalesce("added", empty_spans())))
    return lookup_join(
        scanned.drop("mentions"), discovered_spans, ["row_key"], "left"
    ).select("row_key.doc_id", "row_key", "base_spans", spans.alias("spans"))


def redact_personal_data(
    documents: DataFrame,
    seeds: DataFrame | None = None,
    bootstrap: BootstrapSettings = BootstrapSettings(),
    length_column: str | None = None,
) -> DataFrame:
    """Replace each detected PII span with a tag, preserving all rows and columns.

    Rows without spans, including those with null text, are unchanged. In redacted rows,
    `length_column` is set to the character count of the new text.
    """
    findings = find_personal_data(documents, seeds, bootstrap).select(
        "row_key", "spans"
    )
    affected = materialize(findings.filter(size("spans") > 0).distinct())
    document = col("document")
    spans = col("spans")

    def with_text(text: Column) -> Column:
        updated = document.withField("text", text)
        if length_column is None:
            return updated
        length = F.length(text).cast(documents.schema[length_column].dataType)
        return updated.withField(length_column, length)

    redacted = let(replace_spans(make_valid_utf8(document["text"]), spans), with_text)
    row = when(spans.isNull(), document).otherwise(redacted)
    return with_findings(documents, affected).select(inline(array(row)))


def discover_identifiers(
    documents: DataFrame,
    mentions: DataFrame,
    seeds: DataFrame | None = None,
    bootstrap: BootstrapSettings = BootstrapSettings(),
) -> DataFrame:
    """Return `value` and `trust` for mentions identified by patterns or seeds, not base formats.

    Each row of `mentions` has a `value` and the text `before` and `after` it in a document.
    """
    pattern = explode(context_patterns(col("before"), col("after"))).alias("pattern")
    edges = (
        mentions.select("value", pattern)
        .distinct()
        .withColumn("label", _seed_label(col("value")))
    )
    graph = _filter_selective_patterns(materialize(edges), documents, bootstrap)
    unlabelled_edges = graph.filter(col("label").isNull()).drop("label")
    seed_scores = (graph.limit(0) if seeds is None else seeds).select(
        "value", lit(1.0).alias("trust")
    )
    identifiers, count = seed_scores.distinct(), None
    for _ in range(bootstrap.rounds):
        patterns = materialize(_confident_patterns(graph, identifiers, bootstrap))
        candidate_scores = lookup_join(unlabelled_edges, patterns, ["pattern"]).select(
            "value", (col("confidence") * bootstrap.decay).alias("trust")
        )
        identifiers = materialize(
            candidate_scores.union(seed_scores)
            .groupBy("value")
            .agg(F.max("trust").alias("trust"))
        )
        previous_count, count = count, identifiers.count()
        if count in (0, previous_count):
            break
    return identifiers


def _scan(documents: DataFrame) -> DataFrame:
    """Extract `base_spans` and `mentions` from each row."""

    def extract_matches(text: Column) -> Column:
        mentions = F.filter(
            regex_matches_with_offsets(text, _MENTION_PATTERN),
            lambda m: F.length(m["value"]).between(*_MENTION_LENGTH_RANGE),
        )
        matches = struct(
            base_spans(text).alias("base_spans"), mentions.alias("mentions")
        )
        return when(text.rlike(_PREFILTER_PATTERN), matches)

    return documents.select(
        row_key(), inline(array(let(sanitized_text(), extract_matches)))
    ).withColumn("base_spans", coalesce("base_spans", empty_spans()))


def _filter_selective_patterns(
    graph: DataFrame, documents: DataFrame, bootstrap: BootstrapSettings
) -> DataFrame:
    """Keep the edges of patterns that distinguish mentions from plain words across the corpus.

    Plain-word matches are counted only for patterns that could ever flag an unlabelled mention.
    """
    label = col("label")
    max_support = count_if(~label.eqNullSafe(0))
    can_reach_threshold = max_support / (max_support + 1) >= bootstrap.min_confidence
    is_candidate = (can_reach_threshold & bool_or(label.isNull())).alias("can_vouch")
    pattern_stats = graph.groupBy("pattern").agg(
        F.count("*").alias("mentions"), is_candidate
    )
    candidates = materialize(pattern_stats.filter("can_vouch"))
    if candidates.isEmpty():
        return graph.limit(0)

    def mask_mentions(text: Column) -> Column:
        # Mask with a digit, since no pattern can match across one.
        return when(
            text.rlike(_PREFILTER_PATTERN), regexp_replace(text, _MENTION_PATTERN, "0")
        ).otherwise(text)

    masked_text = let(sanitized_text(), mask_mentions)
    limit = col("mentions") * bootstrap.max_plain_uses
    selective_patterns = count_plain_uses(
        documents, candidates, limit, masked_text
    ).select("pattern")
    return materialize(lookup_join(graph, selective_patterns, ["pattern"], "left_semi"))


def _seed_label(value: Column) -> Column:
    """Return 1 for a seed, 0 for a counter-example and null for an unlabelled mention."""

    def has_valid_match(kind: str) -> Column:
        matches = regexp_extract_all(value, lit(FORMATS[kind]), 0)
        return exists(matches, lambda match: is_valid(kind, match))

    is_seed = array_contains(array(*map(has_valid_match, FORMATS)), True)
    return when(is_seed, 1.0).when(
        value.rlike(rf"^\(?(?:{'|'.join(_COUNTER_EXAMPLE_PATTERNS)})$"), 0.0
    )


def _confident_patterns(
    graph: DataFrame, identifiers: DataFrame, bootstrap: BootstrapSettings
) -> DataFrame:
    trust = coalesce("label", "trust", lit(0.0))
    penalty = (1 - trust) * when(
        col("label").isNull(), bootstrap.unknown_weight
    ).otherwise(1)
    # Decimal sums are exact, so row order can't affect whether a pattern meets the threshold.
    support, total_penalty = (
        F.sum(score.cast("decimal(10, 9)")) for score in (trust, penalty)
    )
    return (
        lookup_join(graph, identifiers, ["value"], "left")
        .groupBy("pattern")
        .agg(
            (support / (support + total_penalty + 1)).cast("double").alias("confidence")
        )
        .filter(col("confidence") >= bootstrap.min_confidence)
    )
