"""Learn a tree of URL path templates per host, with the rate of bad pages for each template.

The tree is built one level of path segments at a time:

1. Variable segments become wildcards: `{id}` for long hexadecimal ids, `{n}` for numbers, and `*`
   for segments that are rare under their parent.
2. Sibling branches with statistically indistinguishable label rates are merged into one subtree.
3. A node's purity (its rate of bad labels) is smoothed towards its parent's. A few labels are
   therefore not enough to flag a node, and an unlabelled node inherits its parent's purity.

Every step is an aggregation or a lookup join, so the URLs can be arbitrarily skewed by host.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat,
    count,
    count_if,
    floor,
    format_string,
    get,
    least,
    lit,
    regexp_replace,
    size,
    split,
    struct,
    try_divide,
    when,
)

from gridfence.operators.skew import lookup_join
from gridfence.sources.scratch import materialize

WILDCARD = "*"

_NODE_COLUMNS = ["host", "template"]
_COUNT_COLUMNS = ["urls", "labelled", "bad"]
_HEX_ID_PATTERN = (
    r"(?i)(?<![0-9a-z-])(?=[a-f-]*+[0-9])(?=[0-9-]*+[a-f])[0-9a-f-]{16,}+(?![0-9a-z])"
)


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for building the template tree.

    A segment with fewer than `min_urls` URLs under its parent becomes a wildcard. Siblings with at
    least `min_labels` labels are bucketed by bad rate into `bands` bands, and those within `max_z`
    standard errors of their band's pooled rate are merged. `smoothing` is the pseudo-count given
    to the parent's purity. Anything beyond `max_depth` segments stays in the last segment.
    """

    min_urls: int = 5
    min_labels: int = 5
    bands: int = 3
    max_z: float = 2.0
    smoothing: float = 5.0
    max_depth: int = 6


@dataclass(frozen=True)
class TemplateTree:
    """A fitted tree: the `prior` for unknown hosts, purity of known `hosts`, and branches by level.

    A branch maps a host's `template` and next `segment` to a `child` template and its purity.
    """

    prior: float
    hosts: DataFrame
    levels: list[DataFrame]
    settings: TreeSettings

    @classmethod
    def learn(
        cls, urls: DataFrame, settings: TreeSettings = TreeSettings()
    ) -> "TemplateTree":
        """Fit the tree on all rows of `host`, `path` and `bad` (null if unlabelled)."""
        paths = materialize(
            urls.groupBy("host", _path_segments(settings)).agg(
                count("*").alias("urls"),
                count("bad").alias("labelled"),
                count_if("bad").alias("bad"),
            )
        )
        totals = (
            paths.agg(*_sum_counts(), F.max(size("segments")).alias("depth"))
            .fillna(0)
            .first()
        )
        # Cap the prior so that only a host's own labels can flag it, whatever the global bad rate.
        prior = min(0.5, (totals.bad + 1) / (totals.labelled + 2))
        host_counts = paths.groupBy("host").agg(*_sum_counts())
        hosts = host_counts.select(
            "host", _smoothed_bad_rate(lit(prior), settings).alias("purity")
        )
        tree = cls(prior, materialize(hosts), [], settings)
        frontier = tree._at_roots(paths)
        for depth in range(totals.depth):
            frontier = materialize(frontier.filter(size("segments") > depth))
            tree.levels.append(_grow_level(frontier, depth, settings))
            frontier = _descend(frontier, tree.levels[-1], depth)
        return tree

    def locate(self, urls: DataFrame) -> DataFrame:
        """Add the deepest `template` matching each row's `host` and `path`, and its `purity`."""
        matched = self._at_roots(urls.select("*", _path_segments(self.settings)))
        for depth, branches in enumerate(self.levels):
            matched = _descend(matched, branches, depth)
        return matched.drop("segments")

    def _at_roots(self, paths: DataFrame) -> DataFrame:
        joined = lookup_join(paths, self.hosts, ["host"], "left")
        return joined.fillna(self.prior, ["purity"]).withColumn("template", lit(""))


def _path_segments(settings: TreeSettings) -> Column:
    """Split a path into segments, masking ids and numbers. The root has one empty segment."""
    masked_path = regexp_replace(
        regexp_replace("path", _HEX_ID_PATTERN, "{id}"), "[0-9]+", "{n}"
    )
    return split(btrim(masked_path, lit("/")), "/+", settings.max_depth).alias(
        "segments"
    )


def _sum_counts() -> list[Column]:
    return [F.sum(name).alias(name) for name in _COUNT_COLUMNS]


def _smoothed_bad_rate(parent_rate: Column, settings: TreeSettings) -> Column:
    return (col("bad") + settings.smoothing * parent_rate) / (
        col("labelled") + settings.smoothing
    )


def _grow_level(paths: DataFrame, depth: int, settings: TreeSettings) -> DataFrame:
    """Build the outgoing branches of each path's current node."""
    parent_cols = [*_NODE_COLUMNS, "purity"]
    segment_or_wildcard = when(
        col("urls") >= settings.min_urls, col("segment")
    ).otherwise(WILDCARD)
    branches = materialize(
        paths.groupBy(*parent_cols, col("segments")[depth].alias("segment"))
        .agg(*_sum_counts())
        .groupBy(*parent_cols, segment_or_wildcard.alias("segment"))
        .agg(*_sum_counts())
    )
    grouped = materialize(_with_merge_group(branches, settings))
    num_siblings = count("*") - 1
    merged_name = when(
        num_siblings > 0, format_string("{%s+%d}", F.min("segment"), num_siblings)
    )
    template = concat("template", lit("/"), "name").alias("template")
    purity = _smoothed_bad_rate(col("purity"), settings).alias("purity")
    children = materialize(
        grouped.groupBy(*parent_cols, "group")
        .agg(*_sum_counts(), merged_name.otherwise(F.min("segment")).alias("name"))
        .select(*_NODE_COLUMNS, "group", struct(template, purity).alias("child"))
    )
    joined = lookup_join(grouped, children, [*_NODE_COLUMNS, "group"])
    return materialize(joined.select(*_NODE_COLUMNS, "segment", "child"))


def _with_merge_group(branches: DataFrame, settings: TreeSettings) -> DataFrame:
    """Add a `group` shared by siblings consistent with one bad rate. Wildcards are never merged."""
    bad_rate = try_divide("bad", "labelled")
    is_testable = (col("labelled") >= settings.min_labels) & (
        col("segment") != WILDCARD
    )
    band = least(floor(bad_rate * settings.bands), lit(settings.bands - 1))
    banded = branches.withColumn("band", when(is_testable, band))
    band_rates = materialize(
        banded.filter(is_testable)
        .groupBy(*_NODE_COLUMNS, "band")
        .agg(try_divide(F.sum("bad"), F.sum("labelled")).alias("pooled"))
    )
    pooled_rate = col("pooled")
    within_max_z = (bad_rate - pooled_rate) ** 2 * col(
        "labelled"
    ) <= settings.max_z**2 * pooled_rate * (1 - pooled_rate)
    # Segments never start with a slash, so a band name can't collide with a segment.
    group = when(within_max_z, format_string("/%d", "band")).otherwise(col("segment"))
    return lookup_join(banded, band_rates, [*_NODE_COLUMNS, "band"], "left").withColumn(
        "group", group
    )


def _descend(paths: DataFrame, branches: DataFrame, depth: int) -> DataFrame:
    """Advance each path by its next segment, falling back to the wildcard or its current node."""
    wildcards = branches.filter(col("segment") == WILDCARD)
    fallbacks = wildcards.select(*_NODE_COLUMNS, col("child").alias("fallback"))
    candidates = paths.withColumn("segment", get("segments", depth))
    candidates = lookup_join(candidates, branches, [*_NODE_COLUMNS, "segment"], "left")
    candidates = lookup_join(candidates, fallbacks, _NODE_COLUMNS, "left")
    next_node = when(col("segment").isNotNull(), coalesce("child", "fallback"))
    updated_cols = {
        name: coalesce(next_node[name], name) for name in ("template", "purity")
    }
    return candidates.withColumns(updated_cols).select(*paths.columns)
