"""Allow or block URLs using hand-written rules, falling back to learned path templates."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    get,
    ifnull,
    lit,
    regexp_extract,
    struct,
    when,
)

from gridfence.llm.expressions import ascii_lower, array_literal, let
from gridfence.llm.path_templates import TemplateTree, TreeSettings

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_ADDED_COLUMNS = ["host", "path", "rule", "verdict", "template", "purity"]


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a lowercase host, including its subdomains, and a path prefix."""

    verdict: str
    host: str
    path: str

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}"
            )


def host_and_path() -> list[Column]:
    """Extract the ASCII-lowercased `host` and the `path` from the `url` column.

    The host runs from the first `://` to the next `/`, `?` or `#`, and the path ends at `?` or `#`.
    Both are empty if the URL is null or has no `://`.
    """
    host, path = (
        regexp_extract(ifnull("url", lit("")), _HOST_AND_PATH_PATTERN, n)
        for n in (1, 2)
    )
    return [let(host, ascii_lower).alias("host"), path.alias("path")]


def learn_templates(
    pages: DataFrame, is_bad: Column, settings: TreeSettings = TreeSettings()
) -> TemplateTree:
    """Learn path templates from all page URLs. `is_bad` is null for unlabelled pages."""
    return TemplateTree.learn(
        pages.select(*host_and_path(), is_bad.alias("bad")), settings
    )


def classify_urls(
    pages: DataFrame,
    tree: TemplateTree,
    rules: Sequence[Rule] = (),
    max_purity: float = 0.8,
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict`, `template` and `purity` to rows with a `url`.

    The longest matching rule applies, with ties broken by rule order. If none matches, `rule` is
    null and the URL is blocked if its template's smoothed bad-page rate exceeds `max_purity`.

    Null, empty and malformed URLs get an empty host and path and are treated as a separate host.
    URLs are never truncated, and identical URLs get the same verdict. Every input row is returned
    once with its other columns, but columns that share a name with an added one are overwritten.
    """
    urls = pages.drop(*_ADDED_COLUMNS).select(
        *host_and_path(), struct("*").alias("page")
    )
    template_verdict = when(col("purity") > max_purity, BLOCK).otherwise(ALLOW)
    return (
        tree.locate(urls)
        .withColumn("fitting", _longest_matching_rule(rules))
        .withColumn("rule", concat("fitting.host", "fitting.path"))
        .withColumn("verdict", coalesce("fitting.verdict", template_verdict))
        .select("page.*", *_ADDED_COLUMNS)
    )


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    def matches(rule: Column) -> Column:
        host_matches = concat(lit("."), "host").endswith(concat(lit("."), rule["host"]))
        return host_matches & col("path").startswith(rule["path"])

    longest_first = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    data_type = "array<struct<verdict: string, host: string, path: string>>"
    return get(
        F.filter(array_literal(list(map(vars, longest_first)), data_type), matches), 0
    )
