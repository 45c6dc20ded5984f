"""Filter URLs using explicit rules and host reputation computed from the link graph.

Trust is personalised PageRank from trusted seeds: good hosts mostly link to good hosts. Distrust is the same algorithm
on the reversed graph from blocked seeds: linking to spam is penalised, but inbound links from spam are not
(Gyöngyi et al., "Combating Web Spam with TrustRank", 2004; Krishnan and Raj, "Web Spam Detection with Anti-Trust
Rank", 2006).
"""

from __future__ import annotations

import functools
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    bool_and,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    least,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    struct,
    substring,
    substring_index,
    transform,
    when,
)

from calltally.llm.columns import ascii_lower, expand_struct
from calltally.operators import HotKeys, salted_join
from calltally.operators.arguments import require_columns, require_positive
from calltally.operators.hot_keys import SALT
from calltally.session import get_shuffle_partitions
from calltally.workspace import materialize, release

ALLOW, BLOCK = "allow", "block"

#: Keywords that mark a host name as gambling, pharmacy, adult, advertising or link spam.
SPAM_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

_HOST = r"://([^/?#]*)"
_PATH = r"://[^/?#]*([^?#]*)"
#: Captures the host of an absolute link. Comments and scripts match with an empty host, so their links are skipped.
_LINK = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)"
    r"""|a\s(?![^<>]*\b(?:nofollow|sponsored|ugc)["'\s>])[^<>]*?(?<![\w-])href\s*=\s*["']?\s*"""
    r"""(?:https?:)?//([^/?#\s"'<>]+))"""
)


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK) or not self.host:
            raise ValueError(
                f"A rule needs a host and the verdict {ALLOW!r} or {BLOCK!r}: {self!r}."
            )


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host between the first ``://`` and ``/``, ``?`` or ``#``; empty without ``://``."""
    return ascii_lower(regexp_extract(coalesce(url, lit("")), _HOST, 1))


def url_path(url: Column | str) -> Column:
    """Extract the path between the host and ``?`` or ``#``; empty without ``://``."""
    return regexp_extract(coalesce(url, lit("")), _PATH, 1)


def apply_rules(
    pages: DataFrame, rules: Sequence[Rule], url_column: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, the longest matching ``rule`` and its ``verdict``; the last two are null if none matches.

    Block rules take precedence over allow rules of equal length. Rules are looked up by host suffix, so the
    per-row cost barely grows with the number of rules.
    """
    require_columns(pages, [url_column])
    host = url_host(url_column)
    path = url_path(url_column)
    match = _longest_matching_rule(host, path, rules)
    fields = [
        host.alias("host"),
        path.alias("path"),
        match["rule"].alias("rule"),
        match["verdict"].alias("verdict"),
    ]
    return expand_struct(pages, struct(*fields))


def extract_host_links(
    pages: DataFrame, url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """Extract ``(source, target, weight)`` edges between distinct hosts, weighted by the number of linking pages.

    Links marked nofollow, sponsored or ugc are not endorsements and are excluded, as are pages without a host or HTML.
    """
    require_columns(pages, [url_column, html_column])
    targets = transform(
        regexp_extract_all(html_column, lit(_LINK), 1), lambda host: ascii_lower(host)
    )
    links = pages.select(
        url_host(url_column).alias("source"),
        explode(array_distinct(targets)).alias("target"),
    )
    is_cross_host = (col("source") != col("target")) & (least("source", "target") != "")
    return (
        links.filter(is_cross_host)
        .groupBy("source", "target")
        .agg(count("*").alias("weight"))
    )


def derive_seed_hosts(
    pages: DataFrame,
    rules: Sequence[Rule],
    spam_words: Sequence[str] = SPAM_WORDS,
    url_column: str = "url",
) -> DataFrame:
    """Derive ``(host, verdict)`` seeds when no curated list is available.

    A host is blocked if a token of its name is in ``spam_words``. Otherwise it gets the verdict that the rules
    assign to more than half of its pages, if there is one.
    """
    classified = apply_rules(pages.select(url_column), rules, url_column)
    spam_pattern = "|".join(map(re.escape, spam_words)) or "(?!)"

    def is_majority(verdict: str) -> Column:
        return 2 * count_if(col("verdict") == verdict) > count("*")

    is_spam = col("host").rlike(f"(^|[.-])({spam_pattern})([.-]|$)")
    verdict = when(is_spam | is_majority(BLOCK), BLOCK).when(is_majority(ALLOW), ALLOW)
    return classified.groupBy("host").agg(verdict.alias("verdict")).dropna()


def compute_host_reputation(
    links: DataFrame,
    seeds: DataFrame,
    damping: float = 0.85,
    steps: int = 20,
    min_distrust: float = 0.1,
) -> DataFrame:
    """Compute ``trust``, ``distrust`` and ``verdict`` for every ``host`` within ``steps`` hops of a seed.

    Each seed starts with unit mass. At each step a host propagates a ``damping`` fraction of the mass it just
    received, split in proportion to its link weights. A seed keeps its own verdict, and is blocked if it has both.
    Any other host is blocked if its distrust reaches ``min_distrust`` and exceeds its trust. Weights of duplicate
    links are summed. Duplicate seeds and links with a null field or a non-positive weight are ignored.
    """
    require_columns(links, ["source", "target", "weight"], "The table of links")
    require_columns(seeds, ["host", "verdict"], "The table of seeds")
    require_positive("steps", steps)
    if not 0 < damping < 1:
        raise ValueError(f"damping must lie between 0 and 1, not {damping!r}.")
    valid_seeds = seeds.filter(isnotnull("host") & col("verdict").isin(ALLOW, BLOCK))
    unique_seeds = valid_seeds.groupBy("host").agg(
        bool_and(col("verdict") == ALLOW).alias("trusting")
    )
    initial_mass = unique_seeds.select(
        _node(col("trusting"), "host").alias("node"), lit(1.0).alias("mass")
    )
    mass_by_step = _propagate_pagerank(
        materialize(initial_mass), _build_transitions(links), damping, steps
    )

    contributions = [
        df.select("node.*", "mass", lit(step).alias("step"))
        for step, df in enumerate(mass_by_step)
    ]
    is_trust, mass = col("trusting"), col("mass")
    scores = (
        functools.reduce(DataFrame.union, contributions)
        .groupBy("host")
        .agg(
            F.sum(when(is_trust, mass).otherwise(0.0)).alias("trust"),
            F.sum(when(is_trust, 0.0).otherwise(mass)).alias("distrust"),
            F.max(when(col("step") == 0, ~is_trust)).alias("blocked_seed"),
        )
    )
    is_distrusted = (col("distrust") >= min_distrust) & (col("distrust") > col("trust"))
    verdict = when(coalesce("blocked_seed", is_distrusted), BLOCK).otherwise(ALLOW)
    reputation = materialize(
        scores.select("host", "trust", "distrust", verdict.alias("verdict"))
    )
    release(*mass_by_step)
    return reputation


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    reputation: DataFrame,
    url_column: str = "url",
) -> DataFrame:
    """Add or replace the ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust`` columns.

    The verdict comes from :func:`apply_rules`, falling back to the host's verdict from :func:`compute_host_reputation`.
    A host unreachable from any seed scores 0 and is allowed, as is a null URL or one without ``://``, whose host
    and path are empty. All rows are kept, including duplicates. The join is salted to handle skew from large hosts.
    """
    classified = apply_rules(pages, rules, url_column).select(
        "host", struct("*").alias("row")
    )
    row = col("row").withField(
        "verdict", coalesce("row.verdict", "verdict", lit(ALLOW))
    )
    for score_column in ("trust", "distrust"):
        row = row.withField(score_column, coalesce(score_column, lit(0.0)))
    return (
        salted_join(classified, reputation, "host", "left")
        .select(row.alias("row"))
        .select("row.*")
    )


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    seeds: DataFrame | None = None,
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Run :func:`classify_urls` with host reputation computed from the pages' own links.

    ``seeds`` defaults to the result of :func:`derive_seed_hosts`. The HTML is only read to extract links and is
    dropped from the result, so it is never shuffled.
    """
    links = extract_host_links(pages, url_column, html_column)
    seeds = (
        derive_seed_hosts(pages, rules, url_column=url_column)
        if seeds is None
        else seeds
    )
    return classify_urls(
        pages.drop(html_column),
        rules,
        compute_host_reputation(links, seeds),
        url_column,
    )


def _longest_matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Return a struct with the longest matching ``rule`` and its ``verdict``.

    Lookup keys are built by truncating the URL to each (host label count, path length) pair used by the rules.
    """
    # "#" is a safe delimiter because it cannot appear in a host.
    rule_keys = [f"{rule.host.lower()}#{rule.path}" for rule in rules]
    block_keys = [key for key, rule in zip(rule_keys, rules) if rule.verdict == BLOCK]
    lengths = sorted({(rule.host.count(".") + 1, len(rule.path)) for rule in rules})
    keys = [
        concat_ws("#", substring_index(host, ".", -labels), substring(path, 1, n))
        for labels, n in lengths
    ]

    def to_sortable_match(key: Column) -> Column:
        verdict = when(key.isin(block_keys), BLOCK).otherwise(ALLOW)
        return struct(
            length(key), verdict.alias("verdict"), replace(key, lit("#")).alias("rule")
        )

    matching_keys = F.filter(
        array(*keys).cast("array<string>"), lambda key: key.isin(rule_keys)
    )
    return array_max(transform(matching_keys, to_sortable_match))


def _node(is_trust: Column, host_column: str) -> Column:
    """Build a node key. Each host has a trust node and a distrust node, so both scores propagate in one run."""
    return struct(is_trust.alias("trusting"), col(host_column).alias("host"))


def _build_transitions(links: DataFrame) -> DataFrame:
    """Materialize the transition probability (``share``) from each ``node`` to each ``next`` node."""
    both_directions = array(
        *(
            struct(
                _node(lit(is_trust), src).alias("node"),
                _node(lit(is_trust), dst).alias("next"),
            )
            for is_trust, src, dst in (
                (True, "source", "target"),
                (False, "target", "source"),
            )
        )
    )
    valid_links = links.dropna(subset=["source", "target"]).filter(col("weight") > 0)
    edges = materialize(valid_links.select(inline(both_directions), "weight"))
    totals = materialize(edges.groupBy("node").agg(F.sum("weight").alias("total")))
    probability = (col("weight") / col("total")).alias("share")
    transitions = materialize(
        salted_join(edges, totals, "node").select("node", "next", probability)
    )
    release(edges, totals)
    return transitions


def _propagate_pagerank(
    initial_mass: DataFrame, transitions: DataFrame, damping: float, steps: int
) -> list[DataFrame]:
    """Return the mass each node receives at steps 0, 1, 2... Their sum is the personalised PageRank.

    The edges are salted on hot keys, shuffled once and cached, so each step shuffles only the mass values.
    """
    hubs = HotKeys.find(transitions, "node")
    partitions = get_shuffle_partitions(initial_mass.sparkSession)
    edges = (
        hubs.deal(transitions)
        .repartition(partitions, "node", SALT)
        .sortWithinPartitions("node", SALT)
        .persist()
    )
    masses = [initial_mass]
    try:
        while len(masses) <= steps and not masses[-1].isEmpty():
            incoming = edges.join(hubs.repeat(masses[-1]), ["node", SALT]).groupBy(
                col("next").alias("node")
            )
            masses.append(
                materialize(
                    incoming.agg(
                        F.sum(col("mass") * col("share") * damping).alias("mass")
                    )
                )
            )
    finally:
        edges.unpersist()
    release(transitions)
    return masses
