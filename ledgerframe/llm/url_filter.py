"""Filter URLs using explicit rules and a learned path-template tree.

Each host has a tree of path segments, built level by level from grouped counts:

1. Numeric, ID-like and low-frequency segments are replaced with wildcards, and their subtrees
   are merged.
2. Sibling branches with statistically indistinguishable bad-page rates are merged, along with
   their subtrees.
3. Each leaf is a template, rejected if its smoothed bad-label rate reaches the threshold.

URLs are pre-aggregated by path shape, so a large host is never collected into a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    get,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    when,
)

from ledgerframe.llm.text import ascii_lower
from ledgerframe.operators.keyed import summarize
from ledgerframe.sources.scratch import SizedCheckpoint, materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_HEX_ID_PATTERN = (
    "(?<![0-9A-Za-z])(?=[A-Fa-f-]{0,32}[0-9])[0-9A-Fa-f-]{16,}+(?![0-9A-Za-z])"
)
_NODE_KEYS = ["host", "template"]
_COUNT_COLUMNS = ("urls", "labelled", "bad")
_ADDED_COLUMNS = ("host", "path", "rule", "verdict", "template", "bad_share")


class Rule(NamedTuple):
    """Allows or blocks the paths that start with ``path``, on ``host`` and all its subdomains."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class TreeSettings:
    """Thresholds for wildcarding segments, merging branches and rejecting templates."""

    # Segments with fewer URLs than this are replaced with a wildcard.
    min_support: int = 5
    # Merging a branch requires at least min_labels labels and an absolute z-score of at most max_z.
    min_labels: int = 5
    max_z: float = 1.96
    # Optional maximum depth. From this level on, the rest of a path is treated as one segment.
    levels: int | None = None
    # Additive smoothing: the pseudo-count added to each template, split evenly into good and bad.
    smoothing: float = 2.0
    reject_from: float = 0.8


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    return ascii_lower(
        regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 1)
    )


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 2)


def longest_matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Return the longest matching rule's ``name`` and ``verdict``, or null. ``BLOCK`` wins ties."""
    rule_matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(lit(rule.host + rule.path), lit(rule.verdict)),
        )
        for rule in sorted(
            rules, key=lambda rule: (len(rule.host + rule.path), rule), reverse=True
        )
    ]
    return coalesce(*rule_matches, lit(None)).cast("struct<name:string,verdict:string>")


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    is_bad: Column | None = None,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``bad_share`` to pages.

    Each ``url`` gets the verdict of its matching rule, falling back to that of its template. The
    tree is learned from all pages, labelled by ``is_bad`` or, where that is null, by their rule.

    A null URL, or one without ``://``, has an empty host and path. Unlabelled templates are
    allowed. Duplicate rows are counted and preserved, empty input produces empty output, and
    existing columns with the same names as the added ones are overwritten.
    """
    parsed = pages.select(
        struct("*").alias("row"),
        url_host("url").alias("host"),
        url_path("url").alias("path"),
        (lit(None) if is_bad is None else is_bad).cast("boolean").alias("is_bad"),
    ).withColumns(
        {
            "fit": longest_matching_rule(col("host"), col("path"), rules),
            "shape": _path_shape(),
        }
    )
    label = coalesce("is_bad", col("fit.verdict") == BLOCK)
    templates = learn_templates(
        parsed.select("host", "path", label.alias("is_bad")), settings
    )

    classified = parsed.join(
        materialize(templates).for_join(), ["host", "shape"], "left"
    ).withColumns(
        {
            "rule": col("fit.name"),
            "verdict": coalesce(
                "fit.verdict", when(col("rejected"), BLOCK), lit(ALLOW)
            ),
        }
    )
    passthrough_cols = [
        name for name in pages.columns if name.lower() not in _ADDED_COLUMNS
    ]
    return classified.select(
        *(col("row")[name].alias(name) for name in passthrough_cols), *_ADDED_COLUMNS
    )


def learn_templates(
    urls: DataFrame, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Return ``template``, ``bad_share`` and ``rejected`` for each ``host`` and path ``shape``.

    ``urls`` must have non-null ``host`` and ``path``, and an ``is_bad`` label (null if unknown).
    """
    shape_counts = urls.groupBy("host", _path_shape().alias("shape")).agg(
        count("*").alias("urls"),
        count("is_bad").alias("labelled"),
        count_if("is_bad").alias("bad"),
    )
    paths = materialize(shape_counts.withColumn("template", lit("")))
    segments = split(
        "shape", "/", -1 if settings.levels is None else settings.levels + 1
    )
    for level in range(1, paths.frame.agg(F.max(size(segments))).first()[0] or 0):
        suffix = F.slice(segments, level + 1, size(segments))
        suffix_stats = _summarize_path_suffixes(paths.frame, suffix, settings)
        if suffix_stats.where("is_supported AND forks").isEmpty():
            paths = _finish(paths, suffix, suffix_stats)
            break
        paths = _extend_templates(paths, get(segments, level), settings)

    bad_share = (col("bad") + settings.smoothing / 2) / (
        col("labelled") + settings.smoothing
    )
    leaves = _sum_counts(paths.frame, *_NODE_KEYS).select(
        *_NODE_KEYS, when(col("labelled") > 0, bad_share).alias("bad_share")
    )
    is_rejected = coalesce(col("bad_share") >= settings.reject_from, lit(False))
    return paths.frame.join(paths.summary_for_join(leaves), _NODE_KEYS).select(
        "host", "shape", "template", "bad_share", is_rejected.alias("rejected")
    )


def _path_shape() -> Column:
    """Normalize the path, replacing long hex IDs with ``{id}`` and other numbers with ``{n}``."""
    escaped = replace(replace("path", lit("{"), lit("{{")), lit("*"), lit("{star}"))
    return regexp_replace(
        regexp_replace(escaped, _HEX_ID_PATTERN, "{id}"), "[0-9]+", "{n}"
    )


def _sum_counts(df: DataFrame, *group_cols: str) -> DataFrame:
    return summarize(
        df, group_cols, *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )


def _summarize_path_suffixes(
    paths: DataFrame, suffix: Column, settings: TreeSettings
) -> DataFrame:
    """Flag whether each non-leaf node's suffixes meet ``min_support`` and whether they differ."""
    with_suffix = paths.where(size(suffix) > 0).withColumn(
        "rest", array_join(suffix, "/")
    )
    is_supported = (F.sum("urls") >= settings.min_support).alias("is_supported")
    return summarize(
        with_suffix, _NODE_KEYS, is_supported, expr("min(rest) <> max(rest) AS forks")
    )


def _finish(
    paths: SizedCheckpoint, suffix: Column, suffix_stats: DataFrame
) -> SizedCheckpoint:
    """Append all remaining segments to the templates in one pass.

    Once no supported node branches, each suffix is either all literals or all wildcards.
    """
    segments = when(col("is_supported"), suffix).otherwise(
        array_repeat(lit("*"), size(suffix))
    )
    joined = paths.frame.join(paths.summary_for_join(suffix_stats), _NODE_KEYS, "left")
    template = concat_ws("/", "template", segments).alias("template")
    return materialize(joined.select("host", "shape", *_COUNT_COLUMNS, template))


def _extend_templates(
    paths: SizedCheckpoint, segment: Column, settings: TreeSettings
) -> SizedCheckpoint:
    """Append the matching branch to the ``template`` of each path with a non-null ``segment``.

    Siblings are pooled by majority label. A branch is merged into its pool if a two-proportion
    z-test finds no significant difference from the rest of the pool, avoiding pairwise comparisons.
    """
    with_segment = paths.frame.withColumn("segment", segment)
    branch = when(col("urls") >= settings.min_support, col("segment")).otherwise("*")
    children = _sum_counts(
        with_segment.dropna(subset="segment"), *_NODE_KEYS, "segment"
    )
    children = children.withColumn("branch", branch)

    branches = _sum_counts(children, *_NODE_KEYS, "branch").where(
        col("labelled") >= settings.min_labels
    )
    branches = branches.withColumn(
        "pool", expr("if(2 * bad > labelled, '{bad}', '{good}')")
    )
    pools = _sum_counts(branches, *_NODE_KEYS, "pool").selectExpr(
        *_NODE_KEYS, "pool", "labelled AS pooled", "bad / labelled AS share"
    )
    variance = expr("labelled * share * (1 - share) * (1 - labelled / pooled)")
    within_max_z = (
        expr("pow(bad - labelled * share, 2)") <= settings.max_z**2 * variance
    )
    pooled = branches.join(paths.summary_for_join(pools), [*_NODE_KEYS, "pool"])
    merged = pooled.where(within_max_z & expr("labelled < pooled")).select(
        *_NODE_KEYS, "branch", "pool"
    )

    segment_mapping = children.join(
        paths.summary_for_join(merged), [*_NODE_KEYS, "branch"], "left"
    ).select(*_NODE_KEYS, "segment", coalesce("pool", "branch").alias("step"))
    joined = with_segment.join(
        paths.summary_for_join(segment_mapping), [*_NODE_KEYS, "segment"], "left"
    )
    template = concat_ws("/", "template", "step").alias("template")
    return materialize(joined.select("host", "shape", *_COUNT_COLUMNS, template))
