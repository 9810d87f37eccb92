"""Allow or block URLs by rule, falling back to host link-graph scores when no rule matches.

The rules provide the seeds. Trust propagates from allowed hosts along links, as personalised
PageRank (Gyöngyi, Garcia-Molina and Pedersen, "Combating Web Spam with TrustRank", 2004). Distrust
propagates from blocked hosts along reversed links, since a host is responsible for its outbound
links but not its inbound ones (Krishnan and Raj, "Web Spam Detection with Anti-Trust Rank", 2006).
The implementation uses only built-in Spark SQL functions.
"""

from __future__ import annotations

import string
from collections.abc import Iterable
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    call_function,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    get,
    greatest,
    length,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
    xxhash64,
)

from meterhouse.llm.tables import join_lookup, with_join_hint
from meterhouse.session import create_local_dataframe
from meterhouse.storage import ScratchSpace, materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
# Captures the host of an anchor's href, if the URL is absolute or protocol-relative.
_LINKED_HOST = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""
)
# Arcs per salted slice of a host. Salting spreads high-degree hosts across tasks to avoid skew.
_SLICE_ARCS = 100_000
_ARC_KEYS = ["kind", "host", "slice"]
# The longest name that DNS allows.
_MAX_HOST_LENGTH = 253


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str]]
) -> DataFrame:
    """Rules from pairs such as ``("block", "example.com/en/")``."""
    return create_local_dataframe(spark, rules, {"verdict": "string", "rule": "string"})


def classify_urls(
    pages: DataFrame, rules: DataFrame, threshold: float = 0.5, damping: float = 0.85
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the matching ``rule``, and a ``verdict``.

    A rule matches its host and all subdomains by path prefix. The longest rule takes precedence,
    and block rules win ties. If no rule matches, a URL is blocked when its host's ``suspicion``
    reaches the threshold and exceeds its ``trust``; both are added as columns, with ``distrust``.
    A host's seed weight is the fraction of its pages that rules allow or block, so a fully blocked
    host starts with a distrust of 1, split among the hosts linking to it. To keep a high in-degree
    from diluting that signal, a host's suspicion is at least the damped mean distrust, capped at 1
    each, of the hosts it links to.

    A null URL, or one without ``://``, has an empty host and path and is allowed. Null ``html`` has
    no links, and long html is scanned without truncation. Duplicate rows get the same verdict, and
    empty input gives empty output.

    Args:
        rules: Rows of ``rule`` (a host followed by a path prefix) and ``verdict``.
    """
    parsed_pages = pages.withColumns(
        {"host": extract_host(col("url")), "path": extract_path(col("url"))}
    )
    with ScratchSpace(pages.sparkSession, "hosts") as scratch:
        host_rules = scratch.keep(
            _rules_by_host(parsed_pages.select("host").distinct(), rules)
        )
        with_rules, lookup_col = join_lookup(
            parsed_pages.select("host", "path"), host_rules, {"host": col("host")}
        )
        verdict = _first_matching_rule(col(lookup_col)["rules"])["verdict"]
        seeds = (
            with_rules.filter(col("host") != "")
            .groupBy("host")
            .agg(
                (count_if(verdict == ALLOW) / count("*")).alias("trust"),
                (count_if(verdict == BLOCK) / count("*")).alias("distrust"),
            )
        )
        edges = scratch.keep(extract_host_edges(parsed_pages))
        scores = _with_suspicion(propagate_trust(edges, seeds, damping), edges, damping)
        hosts = materialize(scores.join(host_rules, "host", "full"), "hosts")

    joined, lookup_col = join_lookup(parsed_pages, hosts, {"host": col("host")})
    rule = _first_matching_rule(col(lookup_col)["rules"])
    trust, distrust, suspicion = (
        coalesce(col(lookup_col)[name], lit(0.0))
        for name in ("trust", "distrust", "suspicion")
    )
    link_verdict = when(
        (suspicion >= threshold) & (suspicion > trust), BLOCK
    ).otherwise(ALLOW)
    return joined.withColumns(
        {
            "rule": rule["rule"],
            "verdict": coalesce(rule["verdict"], link_verdict),
            "trust": trust,
            "distrust": distrust,
            "suspicion": suspicion,
        }
    ).drop(lookup_col)


def extract_host(url: Column) -> Column:
    return _ascii_lower(coalesce(regexp_extract(url, _HOST_AND_PATH, 1), lit("")))


def extract_path(url: Column) -> Column:
    return coalesce(regexp_extract(url, _HOST_AND_PATH, 2), lit(""))


def extract_host_edges(pages: DataFrame) -> DataFrame:
    """Return the distinct ``source`` and ``target`` host pairs of links, excluding self-loops."""
    targets = array_distinct(regexp_extract_all("html", lit(_LINKED_HOST), 1))
    return (
        pages.filter(col("host") != "")
        .select(col("host").alias("source"), explode(targets).alias("target"))
        .withColumn("target", _ascii_lower(col("target")))
        .filter(col("source") != col("target"))
        .distinct()
    )


def propagate_trust(
    edges: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` for each ``host`` with a nonzero score.

    Each is the series ``seeds + damping * P seeds + damping² * P² seeds + ...``, which is
    personalised PageRank without normalizing by the seed total, so thresholds are independent of
    crawl size. Each iteration propagates the previous iteration's gains for both scores, until the
    remaining gain of each score, summed over all hosts, is within the tolerance. Convergence is
    checked on the sum because small gains from many hosts can accumulate at a single host.

    The arcs are bucketed once, so an iteration shuffles only one or two values per host. Only the
    last two iterations are retained.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError("need 0 <= damping < 1 and a tolerance above 0")
    spark = edges.sparkSession
    with ScratchSpace(spark, "pagerank") as scratch, ExitStack() as step_cleanup:
        arcs = edges.selectExpr(
            "stack(2, 'trust', source, target, 'distrust', target, source) AS (kind, host, to)"
        )
        degrees = scratch.keep(
            arcs.groupBy("kind", "host").agg(count("*").alias("degree"))
        )
        salted_arcs = arcs.join(degrees, ["kind", "host"]).select(
            "kind", "host", pmod(xxhash64("to"), _slice_count()).alias("slice"), "to"
        )
        arcs = scratch.keep_in_buckets(salted_arcs, _ARC_KEYS)
        gains = seeds.unpivot("host", ["trust", "distrust"], "kind", "gain").filter(
            "gain > 0"
        )
        ranks = scratch.keep(gains.withColumn("total", col("gain")))
        while _remaining_gain_bound(ranks, damping) > tolerance:
            with step_cleanup.pop_all():
                step_scratch = step_cleanup.enter_context(ScratchSpace(spark, "step"))
                ranks = step_scratch.keep(
                    _propagate_step(ranks, arcs, degrees, damping)
                )
        totals = (
            F.sum(when(col("kind") == kind, col("total")).otherwise(0.0)).alias(kind)
            for kind in ("trust", "distrust")
        )
        return materialize(ranks.groupBy("host").agg(*totals), "ranks")


def _slice_count() -> Column:
    return ceil(col("degree") / _SLICE_ARCS)


def _propagate_step(
    ranks: DataFrame, arcs: DataFrame, degrees: DataFrame, damping: float
) -> DataFrame:
    """Run one iteration, returning each host's new ``gain`` and updated ``total``."""
    contributions = (
        ranks.filter("gain > 0")
        .join(degrees, ["kind", "host"])
        .withColumn("slice", explode(sequence(lit(0), _slice_count() - 1)))
        .select(*_ARC_KEYS, (damping * col("gain") / col("degree")).alias("gain"))
    )
    return (
        arcs.join(contributions, _ARC_KEYS)
        .selectExpr("kind", "to AS host", "gain", "gain AS total")
        .unionByName(ranks.withColumn("gain", lit(0.0)))
        .groupBy("kind", "host")
        .agg(F.sum("gain").alias("gain"), F.sum("total").alias("total"))
    )


def _with_suspicion(scores: DataFrame, edges: DataFrame, damping: float) -> DataFrame:
    """Add ``suspicion``: each host's distrust, corrected for the in-degrees of its link targets."""
    targets = scores.selectExpr("host AS target", "least(distrust, 1D) AS distrust")
    exposures = (
        edges.join(targets, "target", "left")
        .groupBy(col("source").alias("host"))
        .agg((damping * F.sum("distrust") / count("*")).alias("exposure"))
    )
    suspicion = greatest("distrust", "exposure").alias("suspicion")
    return scores.join(exposures, "host", "full").select(*scores.columns, suspicion)


def _remaining_gain_bound(gains: DataFrame, damping: float) -> float:
    """Return an upper bound on either score's remaining gain, which decays by ``damping``."""
    totals = gains.groupBy("kind").agg(F.sum("gain")).collect()
    return max((total for _, total in totals), default=0.0) * damping / (1 - damping)


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _rules_by_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Collect the ``rules`` for each host and its parent domains, highest precedence first.

    Hosts without rules are omitted.
    """
    rule = col("rule")
    parsed_rules = rules.filter(
        rule.isNotNull() & col("verdict").isin(ALLOW, BLOCK)
    ).select(
        _ascii_lower(substring_index(rule, "/", 1)).alias("domain"),
        struct(
            length(rule).alias("length"),
            "verdict",
            "rule",
            regexp_extract(rule, "(?s)/.*", 0).alias("prefix"),
        ).alias("entry"),
    )
    # Only the end of an overlong host can be a valid domain, so truncate to limit the suffix count.
    host_suffix = right("host", lit(_MAX_HOST_LENGTH + 1))
    label_counts = sequence(lit(1), size(split(host_suffix, r"\.")))
    dot = lit(".")
    domains = transform(
        label_counts, lambda n: call_function("substring_index", host_suffix, dot, -n)
    )
    return (
        hosts.filter(col("host") != "")
        .select("host", explode(domains).alias("domain"))
        .join(with_join_hint(parsed_rules), "domain")
        .groupBy("host")
        .agg(sort_array(collect_set("entry"), asc=False).alias("rules"))
    )


def _first_matching_rule(rules: Column) -> Column:
    return get(F.filter(rules, lambda rule: col("path").startswith(rule["prefix"])), 0)
