"""URL filtering with allow/block rules and link-based host reputation.

Trust propagates from trusted hosts along outgoing links, as personalised PageRank (TrustRank: Gyöngyi
et al., 2004). Distrust propagates in reverse, from blocked hosts to the hosts that link to them
(Anti-TrustRank: Krishnan and Raj, 2006). Only DataFrame expressions are used; no Python runs on executors.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    split,
    struct,
    translate,
    when,
    xxhash64,
)

from mergewright.llm.frames import (
    columns_except,
    compact_storage,
    materialize_bucketed,
    get_bucket_count,
)
from mergewright.operators.skew import salted_join
from mergewright.operators.stacking import union_all
from mergewright.workspace import materialize, materialize_with_metrics

ALLOW, BLOCK = "allow", "block"

# Trust and distrust propagate together over two disjoint graphs, so nodes are keyed by verdict and host.
_NODE_KEYS = ("verdict", "host")

# Updating the running totals rewrites them all, so deltas are merged in batches of this many iterations.
_WAVES_PER_TOTAL = 8

_URL = r"://([^/?#]*)([^?#]*)"
# Comments and scripts are matched only to be skipped.
_ANCHOR = r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|(a\s[^<>]*))"
_LINKED_HOST = r"""(?i)\shref\s*+=\s*+["']?\s*+(?:https?:)?//([^/?#"'\s]+)"""
_NOFOLLOW_REL = r"""(?i)\srel\s*+=\s*+["']?[^"'=]*\b(?:nofollow|ugc|sponsored)\b"""


@dataclass(frozen=True)
class UrlRule:
    """A rule that applies `verdict` to URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a rule's verdict is {ALLOW} or {BLOCK}")

    def __str__(self) -> str:
        return self.host + self.path


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    seeds: DataFrame | None = None,
    *,
    min_distrust: float = 0.05,
    damping: float = 0.85,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Add each page's ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust``.

    The longest matching rule applies, and block rules take precedence in a tie. If no rule matches, a page
    is blocked when its host's distrust is at least `min_distrust` and exceeds its trust. A host is a seed if
    the rules give most of its pages the same verdict, or if it is listed in `seeds` (``host``, ``verdict``).
    For a positive `min_distrust`, scores are accurate to `tolerance` * `min_distrust` at any crawl size.

    A URL that is null or has no ``://`` has an empty host and path, no reputation, and is allowed. Null
    HTML has no links. Links are deduplicated by host pair, so duplicate rows do not affect propagation, and
    ids do not affect the result. HTML is never truncated. Empty input gives empty output.
    """
    parsed_pages = _match_url_rules(pages, rules)
    rule_seeds = _derive_seed_hosts(parsed_pages)
    links = extract_host_links(pages)
    seeds = (
        rule_seeds
        if seeds is None
        else rule_seeds.union(seeds.select(_ascii_lower("host"), "verdict"))
    )
    max_error = tolerance * min_distrust if 0 < min_distrust < 1 else tolerance
    scores = compute_host_reputation(links, seeds, damping=damping, tolerance=max_error)

    trust, distrust = (coalesce(name, lit(0.0)) for name in ("trust", "distrust"))
    reputation_verdict = when(
        (distrust >= min_distrust) & (distrust > trust), BLOCK
    ).otherwise(ALLOW)
    output_columns = {
        "host": col("host"),
        "path": col("path"),
        "rule": col("ruling.rule"),
        "verdict": coalesce("ruling.verdict", reputation_verdict),
        "trust": trust,
        "distrust": distrust,
    }
    return salted_join(
        parsed_pages, scores, ["host"], "left", spread_by=["row.page_id", "row.url"]
    ).select(
        *columns_except(pages.columns, output_columns, "row"),
        *(column.alias(name) for name, column in output_columns.items()),
    )


def find_suspect_hosts(pages: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Return hosts with one of `keywords` as a hostname token, as block seeds for a crawl with no blocklist."""
    hosts = pages.select(
        _extract_host("url").alias("host"), lit(BLOCK).alias("verdict")
    )
    return hosts.filter(
        arrays_overlap(split("host", "[^a-z]+"), lit(list(keywords)))
    ).distinct()


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Return distinct cross-host edges (``source``, ``target``), skipping nofollow, ugc and sponsored links."""
    anchors = pages.select(
        _extract_host("url").alias("source"),
        explode(regexp_extract_all("html", lit(_ANCHOR))).alias("anchor"),
    )
    links = anchors.filter(
        col("anchor").contains("//") & ~col("anchor").rlike(_NOFOLLOW_REL)
    ).select(
        "source",
        _ascii_lower(regexp_extract("anchor", _LINKED_HOST, 1)).alias("target"),
    )
    return links.filter("source != '' AND target != '' AND source != target").distinct()


def compute_host_reputation(
    links: DataFrame,
    seeds: DataFrame,
    *,
    damping: float = 0.85,
    tolerance: float = 1e-3,
    list_size: int = 1024,
) -> DataFrame:
    """Compute and materialize ``trust`` and ``distrust`` for every ``host`` reachable from a seed.

    `links` must be distinct. Each seed starts with a score of 1, so thresholds are independent of graph
    size. In each iteration, a host scales its latest score delta by `damping` and splits it evenly among its
    neighbours; dangling nodes propagate nothing. Iteration stops once the total remaining contribution to
    all scores is below `tolerance`, regardless of the number of seeds. `list_size` only affects storage.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError(
            "scores converge only with a damping below 1 and a positive tolerance"
        )
    graph = LinkGraph.build(links, list_size)
    seeds = seeds.select(*_NODE_KEYS).filter(col("host") != "").distinct()
    frontier, metrics = materialize_with_metrics(
        graph.with_degrees(seeds).withColumn("mass", lit(1.0)),
        moving=bool_or(col("degree") > 0),
    )
    # Each iteration keeps at most `damping` of the previous mass, so a geometric series bounds the residual.
    residual_bound = (
        F.sum(when(col("degree") > 0, col("mass"))) * damping / (1 - damping)
    )
    partial_scores = [_mass_to_scores(frontier)]
    with compact_storage(links.sparkSession):
        while metrics["moving"]:
            if len(partial_scores) > _WAVES_PER_TOTAL:
                partial_scores = [_materialize_totals(partial_scores)]
            frontier, metrics = materialize_with_metrics(
                graph.hand_on(frontier, damping), moving=residual_bound >= tolerance
            )
            partial_scores.append(_mass_to_scores(frontier))
    return _materialize_totals(partial_scores)


@dataclass(frozen=True)
class LinkGraph:
    """Forward and reverse adjacency lists, materialized once so that each iteration shuffles only scores.

    A node's neighbours are split into `lists` of about `list_size` to avoid skew from high-degree nodes. Each
    neighbour is stored with its own degree, which determines how many lists it joins in the next iteration.
    """

    degrees: DataFrame
    lists: DataFrame
    list_size: int

    @classmethod
    def build(cls, links: DataFrame, list_size: int) -> "LinkGraph":
        bidirectional_edges = expr(
            f"stack(2, '{ALLOW}', source, target, '{BLOCK}', target, source)"
        )
        edges = materialize(
            links.select(bidirectional_edges.alias(*_NODE_KEYS, "neighbour"))
        )
        degrees = materialize(
            edges.groupBy(*_NODE_KEYS).agg(count("*").alias("degree"))
        )
        neighbour_degrees = degrees.toDF("verdict", "neighbour", "onward")
        edges = salted_join(edges, degrees, _NODE_KEYS, spread_by=["neighbour"])
        edges = salted_join(
            edges,
            neighbour_degrees,
            ["verdict", "neighbour"],
            "left",
            spread_by=["host"],
        )
        neighbour = expr("struct(neighbour AS host, coalesce(onward, 0) AS degree)")
        adjacency_lists = (
            edges.withColumn(
                "list", pmod(xxhash64("neighbour"), ceil(col("degree") / list_size))
            )
            .repartition(get_bucket_count(links.sparkSession), *_NODE_KEYS, "list")
            .groupBy(*_NODE_KEYS, "list")
            .agg(collect_list(neighbour).alias("neighbours"))
        )
        return cls(
            degrees,
            materialize_bucketed(adjacency_lists, *_NODE_KEYS, "list"),
            list_size,
        )

    def with_degrees(self, nodes: DataFrame) -> DataFrame:
        return nodes.join(self.degrees, list(_NODE_KEYS), "left").fillna({"degree": 0})

    def hand_on(self, frontier: DataFrame, damping: float) -> DataFrame:
        """Propagate one hop from `frontier` (nodes with ``degree`` and ``mass``) and return the next frontier."""
        contributions = frontier.filter("degree > 0").select(
            *_NODE_KEYS,
            expr(f"explode(sequence(0L, (degree - 1) DIV {self.list_size}))").alias(
                "list"
            ),
            (col("mass") * damping / col("degree")).alias("share"),
        )
        messages = contributions.join(self.lists, [*_NODE_KEYS, "list"]).select(
            "verdict", inline("neighbours"), "share"
        )
        return messages.groupBy(*_NODE_KEYS, "degree").agg(F.sum("share").alias("mass"))


def _mass_to_scores(frontier: DataFrame) -> DataFrame:
    return frontier.select(
        "host",
        _mass_for_verdict(ALLOW).alias("trust"),
        _mass_for_verdict(BLOCK).alias("distrust"),
    )


def _materialize_totals(partial_scores: Sequence[DataFrame]) -> DataFrame:
    totals = (F.sum(name).alias(name) for name in ("trust", "distrust"))
    return materialize(union_all(partial_scores).groupBy("host").agg(*totals))


def _mass_for_verdict(verdict: str) -> Column:
    return when(col("verdict") == verdict, col("mass")).otherwise(0.0)


def _match_url_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Return each page as a ``row`` struct with its ``host``, ``path`` and longest matching rule (``ruling``)."""
    host, path = col("host"), col("path")
    rule_matches = (
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(lit(str(rule)).alias("rule"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(str(rule)), rule.verdict == ALLOW)
        )
    )
    no_match = lit(None).cast("struct<rule: string, verdict: string>")
    url_path = coalesce(regexp_extract("url", _URL, 2), lit(""))
    parsed_pages = pages.select(
        struct("*").alias("row"),
        _extract_host("url").alias("host"),
        url_path.alias("path"),
    )
    return parsed_pages.withColumn("ruling", coalesce(*rule_matches, no_match))


def _derive_seed_hosts(parsed_pages: DataFrame) -> DataFrame:
    majority_verdicts = (
        when(2 * count_if(col("ruling.verdict") == verdict) > count("*"), verdict)
        for verdict in (ALLOW, BLOCK)
    )
    return (
        parsed_pages.groupBy("host")
        .agg(coalesce(*majority_verdicts).alias("verdict"))
        .dropna()
    )


def _extract_host(url_col: str) -> Column:
    return coalesce(_ascii_lower(regexp_extract(url_col, _URL, 1)), lit(""))


def _ascii_lower(text: Column | str) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)
