"""URL filtering: apply explicit rules first, then propagate trust and distrust from them over the host link graph.

Trust is personalised PageRank on the link graph (Gyongyi, Garcia-Molina and Pedersen, 2004): a good host seldom links to
a bad one. Distrust is the same on the reversed graph (Krishnan and Raj, 2006): a host that links to bad ones is suspect.
Only built-in DataFrame functions are used, so no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.columns import assign, project, summarize
from tillhouse.operators.joins import find_hot_keys, join_salted
from tillhouse.session import materialize, materialize_to_parquet

_URL = "://([^/?#]*)([^?#]*)"
_ABSOLUTE_LINK = r"""(?i)<a(?=\s)(?![^<>]*\bnofollow\b)[^<>]*?\shref\s*+=\s*+["']?\s*+(?:https?:)?//([^/?#"'\s<>]++)"""
_PROPAGATION_KEYS = ["signal", "host"]


class Rule(NamedTuple):
    """Allows or blocks the URLs on ``host`` and its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def _ascii_lower_expr(expr: str) -> str:
    return f"translate({expr}, '{ascii_uppercase}', '{ascii_lowercase}')"


def _url_part_expr(group: int) -> str:
    return f"regexp_extract(coalesce(url, ''), '{_URL}', {group})"


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return (page_id, host, path, rule, verdict) using the longest matching rule.

    Block rules win ties. ``rule`` and ``verdict`` are null if no rule matches.
    """
    host, path = F.col("host"), F.col("path")
    matches = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(
            rules,
            key=lambda rule: (-len(rule.name), rule.verdict != "block", rule.name),
        )
    ]
    best_match = F.coalesce(
        *matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )
    parsed = project(
        pages,
        "page_id",
        host=_ascii_lower_expr(_url_part_expr(1)),
        path=_url_part_expr(2),
    )
    return parsed.withColumn("best", best_match).select(
        "page_id", "host", "path", "best.*"
    )


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Extract distinct (source, target) host pairs from anchor tags, excluding self-links and nofollow links."""
    targets = F.array_distinct(F.regexp_extract_all("html", F.lit(_ABSOLUTE_LINK)))
    anchors = pages.select("url", F.explode_outer(targets).alias("target"))
    links = project(
        anchors,
        source=_ascii_lower_expr(_url_part_expr(1)),
        target=_ascii_lower_expr("target"),
    )
    return links.filter("source <> '' AND source <> target").distinct()


def propagate_trust(
    links: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Propagate ``seeds`` (host, signal: 'trust' or 'distrust') over ``links`` and return (host, trust, distrust).

    A host's score is 1 if it is a seed, plus ``damping`` times its neighbours' contributions, where each neighbour
    splits its score evenly across its edges. This is personalised PageRank scaled so that each seed has weight 1, which
    makes thresholds comparable across graphs. Iteration stops once every score increases by less than ``tolerance``.
    Hosts that neither signal reaches are omitted.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError(
            "Scores converge only with a damping from 0 to below 1 and a positive tolerance."
        )
    forward_edges = project(links, signal="'trust'", host="source", next="target")
    edges = forward_edges.unionByName(
        project(links, signal="'distrust'", host="target", next="source")
    )
    degrees = materialize_to_parquet(
        summarize(edges, *_PROPAGATION_KEYS, degree="count(*)")
    )
    hot_keys = find_hot_keys(degrees, _PROPAGATION_KEYS, "degree")

    scores = materialize(
        project(seeds.select(*_PROPAGATION_KEYS).distinct(), "*", score="1D", gain="1D")
    )
    while scores.agg(F.max("gain") >= tolerance).first()[0]:
        contributions = project(
            scores.filter("gain > 0").join(degrees, _PROPAGATION_KEYS),
            *_PROPAGATION_KEYS,
            gain=f"{damping}D * gain / degree",
        )
        incoming = project(
            join_salted(edges, contributions, _PROPAGATION_KEYS, hot_keys),
            "signal",
            "gain",
            host="next",
            score="gain",
        )
        combined = assign(scores, gain="0D").unionByName(incoming)
        scores = materialize(
            summarize(
                combined, *_PROPAGATION_KEYS, score="sum(score)", gain="sum(gain)"
            )
        )
    score_exprs = {
        name: f"sum(IF(signal = '{name}', score, 0))" for name in ("trust", "distrust")
    }
    return summarize(scores, "host", **score_exprs)


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    extra_seeds: DataFrame | None = None,
    min_distrust: float = 0.02,
    damping: float = 0.85,
) -> DataFrame:
    """Classify each (page_id, url, html) row and return (page_id, host, path, rule, verdict, trust, distrust).

    The host follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased; the path follows it up to
    ``?`` or ``#``. The longest matching rule applies. A host is a trust seed if the rules allow most of its pages, and
    a distrust seed if they block most; ``extra_seeds`` adds any number of seeds in the format of ``propagate_trust``.
    A page with no matching rule is blocked if its host's distrust is at least ``min_distrust`` and exceeds its trust,
    and allowed otherwise.

    A null URL, or one without ``://``, has an empty host and path and is allowed. Null or empty HTML has no links, and
    long HTML is not truncated. Every input row produces one output row, even if its id is null or duplicated. Links
    are deduplicated. Empty input produces no rows.
    """
    rule_results = apply_rules(pages, rules)
    signal_expr = """CASE WHEN 2 * count_if(verdict = 'allow') > count(*) THEN 'trust'
                     WHEN 2 * count_if(verdict = 'block') > count(*) THEN 'distrust' END"""
    hosts = materialize_to_parquet(
        summarize(rule_results, "host", signal=signal_expr, pages="count(*)")
    )
    seeds = hosts.filter("signal IS NOT NULL").select(*_PROPAGATION_KEYS)
    if extra_seeds is not None:
        seeds = seeds.unionByName(extra_seeds.select(*_PROPAGATION_KEYS))
    scores = propagate_trust(
        materialize_to_parquet(extract_host_links(pages)), seeds, damping
    )

    scored = join_salted(
        rule_results, scores, "host", find_hot_keys(hosts, "host", "pages"), "left"
    )
    fallback_verdict = (
        f"IF(distrust >= {min_distrust}D AND distrust > trust, 'block', 'allow')"
    )
    return assign(
        scored.fillna(0.0, ["trust", "distrust"]),
        verdict=f"coalesce(verdict, {fallback_verdict})",
    )
