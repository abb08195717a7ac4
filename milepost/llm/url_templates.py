"""Classify URLs by rules and learned path templates, using only built-in Spark functions.

Each host's paths form a tree, which is generalised from the root down:

1. numbers and long hexadecimal ids within a segment are masked as ``{n}`` and ``{id}``;
2. if a node has many low-frequency children, they are treated as a path variable and become ``*``;
3. children whose bad-page rate does not differ significantly from that of the sibling with the most
   labels are merged with it, including their subtrees, under ``~`` followed by that sibling's name.

A template is blocked if its purity (the bad-page rate of its labelled pages, smoothed towards the
global rate) reaches a threshold. All counts are pre-aggregated, so large hosts do not cause skew.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.llm.frames import join_lookup
from milepost.operators.joins import lookup, union_all
from milepost.sources.scratch import measured, release_staged, stage

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_HEX_ID = r"(?i)\b(?:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|[0-9a-f]{16,}+)\b"
_COUNT_COLUMNS = ["n_urls", "n_labelled", "n_bad"]

# ``segments`` holds the path segments that have not yet been added to a shape's ``template``.
_HAS_MORE_SEGMENTS = "size(segments) > 0"


@dataclass(frozen=True)
class UrlRule:
    """A rule that matches URLs on ``host`` or its subdomains whose path starts with ``path``."""

    host: str
    path: str
    is_block: bool


@dataclass(frozen=True)
class TreeOptions:
    """Options for generalising and classifying templates.

    A segment with fewer than ``min_support`` URLs is rare, and ``min_variants`` or more rare
    siblings become a wildcard. Branches with at least ``min_support`` labels are merged if their
    two-proportion z-score is within ``max_z``. Purity is smoothed with a pseudocount of
    ``prior_weight`` pages, and a template is blocked at or above ``min_purity``. Segments beyond
    ``max_depth`` are collapsed into ``**`` only if the subtree has too few bad pages for any branch
    to be blocked, so the depth limit never changes a verdict.
    """

    min_support: int = 5
    min_variants: int = 5
    max_z: float = 2.0
    max_depth: int = 8
    prior_weight: float = 2.0
    min_purity: float = 0.75


def classify_urls(
    pages: DataFrame,
    is_bad: Column,
    rules: Sequence[UrlRule] = (),
    options: TreeOptions = TreeOptions(),
) -> DataFrame:
    """Add each ``url``'s ``host``, ``path``, ``rule``, ``template``, ``purity`` and ``verdict``.

    ``is_bad`` is the page label, or null if unknown. The longest matching rule sets the verdict and
    overrides the label, with block rules winning ties. If no rule matches, the verdict is ``block``
    when the template reaches ``min_purity`` and ``allow`` otherwise, including for unlabelled
    templates. A null url, or one without ``://``, has an empty host and path. Duplicate rows are
    counted separately.
    """
    host, path = (
        F.coalesce(F.regexp_extract("url", _HOST_AND_PATH, n), F.lit(""))
        for n in (1, 2)
    )
    url_parts = {
        "host": F.translate(host, string.ascii_uppercase, string.ascii_lowercase),
        "path": path,
    }
    rule = _longest_matching_rule(rules)
    labelled = pages.select("url", is_bad.alias("label")).withColumns(url_parts)
    labelled = labelled.withColumn("label", F.coalesce(rule["is_block"], "label"))
    templates = _build_templates(labelled, options)

    scored = join_lookup(pages.withColumns(url_parts), _url_shape(), templates)
    is_blocked = F.col("purity") >= options.min_purity
    verdict = F.when(F.coalesce(rule["is_block"], is_blocked), "block").otherwise(
        "allow"
    )
    return scored.withColumns({"rule": rule["name"], "verdict": verdict})


def looks_like_junk(html: Column) -> Column:
    """Flag pages whose tag-stripped text is over 5% symbols, as a cheap label. Null if no text."""
    text = F.regexp_replace(html, r"<[^<>]*+>|&#?\w++;", "")
    without_symbols = F.regexp_replace(text, r"[#*$%&|!]++", "")
    return F.try_divide(F.octet_length(without_symbols), F.octet_length(text)) < 0.95


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    host = F.concat(F.lit("."), "host")
    path = F.col("path")
    ranked = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), not rule.is_block)
    )
    matches = [
        F.when(
            host.endswith(f".{rule.host}") & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("name"),
                F.lit(rule.is_block).alias("is_block"),
            ),
        )
        for rule in ranked
    ]
    return F.coalesce(
        *matches, F.lit(None).cast("struct<name: string, is_block: boolean>")
    )


def _url_shape() -> Column:
    """Concatenate the host and path, masking numbers and ids in the path."""
    masked_path = F.regexp_replace(
        F.regexp_replace("path", _HEX_ID, "{id}"), r"\d+", "{n}"
    )
    return F.concat("host", masked_path)


def _build_templates(labelled: DataFrame, options: TreeOptions) -> DataFrame:
    """Map each URL shape to its ``template`` and the template's ``purity`` (null if unlabelled)."""
    counts = [F.count("*"), F.count("label"), F.count_if("label")]
    shapes, tree_depth, n_labelled, n_bad = measured(
        labelled.groupBy(_url_shape().alias("shape"))
        .agg(*(total.alias(name) for total, name in zip(counts, _COUNT_COLUMNS)))
        .withColumn("segments", F.split("shape", "/"))
        .withColumns(
            {"template": F.col("segments")[0], "segments": _segments_after(1)}
        ),
        F.max(F.size("segments")),
        F.sum("n_labelled"),
        F.sum("n_bad"),
        keep=stage,
    )
    prior_n_bad = options.prior_weight * ((n_bad or 0) + 1) / ((n_labelled or 0) + 2)
    for _ in range(min(tree_depth or 0, options.max_depth)):
        shapes = _extend_templates(shapes, options)
    if (tree_depth or 0) > options.max_depth:
        deep = _traverse_remaining_segments(
            shapes.filter(_HAS_MORE_SEGMENTS), prior_n_bad, options
        )
        shapes = union_all([shapes.filter(f"NOT {_HAS_MORE_SEGMENTS}"), deep])

    purity = (F.sum("n_bad") + prior_n_bad) / (
        F.sum("n_labelled") + options.prior_weight
    )
    purities = shapes.groupBy("template").agg(
        F.when(F.sum("n_labelled") > 0, purity).alias("purity")
    )
    return lookup(shapes, purities, ["template"]).select("shape", "template", "purity")


def _traverse_remaining_segments(
    shapes: DataFrame, prior_n_bad: float, options: TreeOptions
) -> DataFrame:
    """Traverse each path to its end, pruning subtrees in which no branch can be blocked."""
    n_bad = F.sum("n_bad")
    max_purity = (n_bad + prior_n_bad) / (
        F.greatest(n_bad, F.lit(1)) + options.prior_weight
    )
    is_prunable = (F.sum("n_labelled") == 0) | (max_purity < options.min_purity)
    while not shapes.filter(_HAS_MORE_SEGMENTS).isEmpty():
        pending = shapes.filter(_HAS_MORE_SEGMENTS)
        nodes = pending.groupBy("template").agg(is_prunable.alias("is_harmless"))
        flagged = stage(lookup(pending, nodes, ["template"]))
        pruned = flagged.filter("is_harmless").withColumns(
            {
                "template": F.concat("template", F.lit("/**")),
                "segments": F.slice("segments", 1, 0),
            }
        )
        to_expand = flagged.filter("NOT is_harmless")
        if options.min_variants > 1:
            to_expand = _skip_unbranched_segments(to_expand)
        parts = [shapes.filter(f"NOT {_HAS_MORE_SEGMENTS}"), pruned, to_expand]
        at_branch_points = stage(union_all(parts).select(*shapes.columns))
        release_staged(shapes, flagged)
        shapes = _extend_templates(at_branch_points, options)
    return shapes


def _skip_unbranched_segments(shapes: DataFrame) -> DataFrame:
    """Append a run of segments without siblings in one step, since they are never generalised."""
    longest_paths = shapes.groupBy("template").agg(
        F.max_by("segments", F.size("segments")).alias("longest")
    )
    diff_pos = F.array_position(
        F.zip_with("segments", "longest", lambda a, b: a != b), True
    )
    prefix_length = (
        F.when(diff_pos > 0, diff_pos - 1).otherwise(F.size("longest")).cast("int")
    )
    with_longest = lookup(shapes, longest_paths, ["template"])
    run_lengths = with_longest.groupBy("template").agg(
        F.min(prefix_length).alias("run")
    )
    template = F.concat_ws("/", "template", F.slice("segments", 1, F.col("run")))
    return lookup(shapes, run_lengths, ["template"]).withColumns(
        {"template": template, "segments": _segments_after(F.col("run"))}
    )


def _segments_after(count: Column | int) -> Column:
    return F.slice("segments", count + 1, F.size("segments"))


def _extend_templates(shapes: DataFrame, options: TreeOptions) -> DataFrame:
    """Generalise each shape's next segment, if any, and append it to the ``template``."""
    at_depth = shapes.withColumns(
        {"segment": F.get("segments", 0), "segments": _segments_after(1)}
    )
    pending = at_depth.filter("segment IS NOT NULL")
    children = stage(
        _with_wildcards(_sum_counts(pending, "template", "segment"), options)
    )
    merges = _merge_similar_branches(
        _sum_counts(children, "template", "branch"), options
    )
    segment_mapping = lookup(children, merges, ["template", "branch"]).selectExpr(
        "template", "segment", "coalesce(merged, branch) AS step"
    )
    extended = lookup(pending, segment_mapping, ["template", "segment"]).withColumn(
        "template", F.concat_ws("/", "template", "step")
    )
    result = stage(
        union_all([at_depth.filter("segment IS NULL"), extended]).select(
            *shapes.columns
        )
    )
    release_staged(shapes, children)
    return result


def _with_wildcards(children: DataFrame, options: TreeOptions) -> DataFrame:
    is_rare = F.col("n_urls") < options.min_support
    variants = (
        children.filter(is_rare).groupBy("template").agg(F.count("*").alias("variants"))
    )
    is_wildcard = is_rare & (F.col("variants") >= options.min_variants)
    branch = F.when(is_wildcard, "*").otherwise(F.col("segment"))
    return lookup(children, variants, ["template"]).withColumn("branch", branch)


def _merge_similar_branches(branches: DataFrame, options: TreeOptions) -> DataFrame:
    """Return the ``merged`` name of each branch that is merged with at least one sibling."""
    branches = branches.filter(F.col("n_labelled") >= max(options.min_support, 1))
    reference = F.max(F.struct("n_labelled", "branch", "n_bad")).alias("leader")
    n_branch = F.col("n_labelled")
    n_reference = F.col("leader.n_labelled")
    rate_diff = F.col("n_bad") / n_branch - F.col("leader.n_bad") / n_reference
    pooled_rate = (F.col("n_bad") + F.col("leader.n_bad")) / (n_branch + n_reference)
    variance = pooled_rate * (1 - pooled_rate) * (1 / n_branch + 1 / n_reference)
    similar = lookup(
        branches, branches.groupBy("template").agg(reference), ["template"]
    ).filter(rate_diff * rate_diff <= options.max_z**2 * variance)
    merge_groups = similar.groupBy("template").count().filter("count > 1")
    return lookup(similar, merge_groups, ["template"], "inner").selectExpr(
        "template", "branch", "concat('~', leader.branch) AS merged"
    )


def _sum_counts(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
