"""URL classification by explicit rules and a path template tree, using only DataFrame operations.

Sites generate bad pages in bulk, under paths that share a pattern. Each host's tree is learnt from
its labelled pages and then used to classify all of its URLs, including those never fetched:

1. Variable segments become wildcards: numbers and hexadecimal ids matched by regex, and any
   segment that is rare among the host's URLs at that depth.
2. A branch is retained only if its bad-page rate, or that of a descendant, differs significantly
   from its siblings'. All other branches are merged into a wildcard and their labels are pooled.
3. A template is rejected if its bad-page rate, smoothed towards the host's rate, is high.

Counts are aggregated before the shuffle, so even a host with a third of the crawl causes no skew.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    greatest,
    lit,
    lower,
    posexplode,
    regexp_extract,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    when,
)

from tallyhouse.operators.lookup import join_lookup, measure_lookup
from tallyhouse.session import materialize

ALLOW, BLOCK = "allow", "block"
WILDCARD = "*"
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
VARIABLE_PARTS_PATTERN = r"\b(?=[a-fA-F-]{0,16}[0-9])[0-9a-fA-F-]{16,}+\b|[0-9]+"

# Keywords that indicate gambling, pharmaceutical and adult spam.
SPAM_TERMS = (
    "bets",
    "casino",
    "cialis",
    "jackpot",
    "payday",
    "pills",
    "poker",
    "porn",
    "viagra",
)


class UrlRule(NamedTuple):
    """A rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class TemplateTreeConfig:
    """Hyperparameters for template learning.

    A segment needs ``min_support`` URLs to stay literal. Anything deeper than ``depth`` is treated
    as one segment. ``significance`` is the z-score threshold for retaining a branch. ``smoothing``
    is the pseudo-count given to the prior: the host's bad-page rate for a template, and
    ``base_rate`` for a host.
    """

    min_support: int = 5
    depth: int = 12
    significance: float = 2.58
    smoothing: float = 2.0
    base_rate: float = 0.1
    reject_from: float = 0.7


def classify_urls(
    pages: DataFrame,
    labels: DataFrame,
    rules: Sequence[UrlRule] = (),
    config: TemplateTreeConfig = TemplateTreeConfig(),
) -> DataFrame:
    """Classify ``pages`` (``page_id``, ``url``) using ``rules`` and ``labels`` (``url``, ``bad``).

    Returns ``page_id``, ``host``, ``path``, the matched ``rule`` or null, ``verdict``,
    ``template`` and its ``bad_share``. The longest matching rule applies, with ties broken by list
    order. A URL that is null or has no ``://`` gets an empty host and path. Null labels are
    ignored, and a host without labels is allowed. Duplicate rows are all counted and returned.
    """
    urls = _parse_urls(pages.select("page_id", "url"))
    is_bad = col("bad").cast("boolean")
    url_counts = urls.selectExpr(
        "host", "shape", "1 AS urls", "0 AS labels", "0 AS bad"
    )
    label_counts = _parse_urls(
        labels.select("url", "bad").filter(is_bad.isNotNull())
    ).select("host", "shape", lit(0), lit(1), is_bad.cast("int"))
    templates = learn_templates(
        _sum_url_counts(url_counts.union(label_counts), "host", "shape"), config
    )

    rule = _match_longest_rule(rules)
    template_verdict = when(col("bad_share") >= config.reject_from, BLOCK).otherwise(
        ALLOW
    )
    return join_lookup(urls, measure_lookup(templates), ["host", "shape"]).select(
        "page_id",
        "host",
        "path",
        rule["name"].alias("rule"),
        coalesce(rule["verdict"], template_verdict).alias("verdict"),
        "template",
        "bad_share",
    )


def label_by_content(pages: DataFrame, terms: Sequence[str] = SPAM_TERMS) -> DataFrame:
    """Label pages for ``classify_urls``: bad if ``html`` has any of ``terms``, null if unfetched."""
    html = lower("html")
    matches = [html.contains(term) & html.rlike(rf"\b\Q{term}\E\b") for term in terms]
    is_bad = when(html.isNotNull(), array_contains(array(lit(False), *matches), True))
    return pages.select("url", is_bad.alias("bad"))


def learn_templates(shape_counts: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Learn the ``template`` and ``bad_share`` of each ``host`` and ``shape`` from their counts."""
    shape_counts = materialize(shape_counts)
    segments = shape_counts.select(
        "*", posexplode(split("shape", "/", config.depth + 1)).alias("depth", "segment")
    )
    segment_keys = ["host", "depth", "segment"]
    frequent_segments = _sum_url_counts(segments, *segment_keys).filter(
        greatest("urls", "labels") >= config.min_support
    )
    literal_segments = frequent_segments.select(
        *segment_keys, col("segment").alias("literal")
    )
    default_segment = when(col("depth") == 0, "").otherwise(WILDCARD)
    indexed_segment = struct(
        "depth", coalesce("literal", default_segment).alias("segment")
    )
    routes = materialize(
        join_lookup(segments, measure_lookup(literal_segments), segment_keys, "left")
        .groupBy(*shape_counts.columns)
        .agg(array_sort(collect_list(indexed_segment))["segment"].alias("route"))
    )
    merged_df = materialize(_merge_similar_branches(routes, config))

    def smooth_bad_rate(prior: Column) -> Column:
        return (col("bad") + config.smoothing * prior) / (
            col("labels") + config.smoothing
        )

    host_priors = _sum_url_counts(shape_counts, "host").select(
        "host", smooth_bad_rate(lit(config.base_rate)).alias("prior")
    )
    bad_rates = join_lookup(
        _sum_url_counts(merged_df, "host", "template"),
        measure_lookup(host_priors),
        ["host"],
    ).select("host", "template", smooth_bad_rate(col("prior")).alias("bad_share"))
    templates = merged_df.select("host", "shape", "template")
    return join_lookup(templates, measure_lookup(bad_rates), ["host", "template"])


def _merge_similar_branches(routes: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Add ``template``: the route down to its deepest significant branch, then wildcards."""

    def get_prefix(length: Column) -> Column:
        return array_join(F.slice("route", 1, length), "/")

    node_keys = ["host", "depth", "branch"]
    nodes = routes.withColumn("depth", explode(sequence(lit(1), size("route"))))
    nodes = nodes.withColumns(
        {"parent": get_prefix(col("depth") - 1), "branch": get_prefix(col("depth"))}
    )
    parent_keys = ["host", "depth", "parent"]
    labelled_nodes = nodes.filter("labels > 0")
    mixed_label_parents = (
        _sum_url_counts(labelled_nodes, *parent_keys)
        .filter("bad > 0 AND bad < labels")
        .selectExpr(*parent_keys, "labels AS all_labels", "bad / labels AS share")
    )
    # Two-proportion z-test of a branch against its siblings, squared to avoid division.
    residual = expr("bad - labels * share")
    variance = expr("share * (1 - share) * labels * (1 - labels / all_labels)")
    significant_branches = (
        join_lookup(
            _sum_url_counts(labelled_nodes, *node_keys, "parent"),
            measure_lookup(mixed_label_parents),
            parent_keys,
        )
        .filter((variance > 0) & (residual**2 >= config.significance**2 * variance))
        .select(*node_keys, col("depth").alias("kept"))
    )
    template_segments = transform(
        "route",
        lambda segment, i: when((i < col("kept")) | (i == 0), segment).otherwise(
            WILDCARD
        ),
    )
    return (
        join_lookup(nodes, measure_lookup(significant_branches), node_keys, "left")
        .groupBy(*routes.columns)
        .agg(F.max("kept").alias("kept"))
        .withColumn("template", array_join(template_segments, "/"))
    )


def _sum_url_counts(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in ("urls", "labels", "bad")]
    )


def _parse_urls(urls: DataFrame) -> DataFrame:
    host, path = (
        regexp_extract(coalesce("url", lit("")), HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return urls.withColumns(
        {
            "host": translate(host, string.ascii_uppercase, string.ascii_lowercase),
            "path": path,
            "shape": regexp_replace(path, VARIABLE_PARTS_PATTERN, WILDCARD),
        }
    )


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the ``name`` and ``verdict`` of the longest matching rule, or null if none matches."""
    dotted_host = concat(lit("."), "host")
    cases = []
    for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path)):
        is_match = dotted_host.endswith(f".{rule.host}") & col("path").startswith(
            rule.path
        )
        name = lit(rule.host + rule.path)
        verdict = lit(rule.verdict)
        cases.append(
            when(is_match, struct(name.alias("name"), verdict.alias("verdict")))
        )
    return coalesce(*cases, lit(None).cast("struct<name: string, verdict: string>"))
