"""Allow or block web pages using explicit URL rules and host reputation from the link graph.

Only built-in Spark functions are used, so no Python runs on the executors.
"""

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_overlap,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    regexp_extract,
    regexp_extract_all,
    split,
    struct,
    translate,
    when,
)

from cardsignal.llm.link_graph import DISTRUST, TRUST, propagate_trust
from cardsignal.operators.lookup import Lookup

ALLOW, BLOCK = "allow", "block"

HOST_PATTERN = r"://([^/?#]*)"
PATH_PATTERN = r"://[^/?#]*([^?#]*)"
LINK_HOST_PATTERN = (
    r"""(?i)<a\s[^<>]*?\bhref\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+)"""
)

# Hostname keywords that indicate gambling, adult, pharma spam and malicious sites.
BLOCKED_WORDS = (
    "adult",
    "bets",
    "betting",
    "casino",
    "malware",
    "phishing",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    seeds: DataFrame,
    min_distrust: float = 0.05,
    damping: float = 0.85,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Assign a verdict to each row of ``pages``, which has ``page_id``, ``url`` and ``html``.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust``. The
    longest matching rule wins, with ties broken by list order. If no rule matches, the host scores
    propagated from ``seeds`` over the link graph are used (see ``link_graph.propagate_trust``). The
    page is blocked if its distrust is at least ``min_distrust`` and strictly exceeds both its trust
    and the baseline expected from linking to the graph's hosts at random.

    A URL that is null or lacks ``://`` has an empty host and path and is allowed. Null HTML has no
    links. Duplicate rows and rows with a null id are processed like any other, other columns are
    ignored, and empty input gives empty output.
    """
    host_scores = propagate_trust(
        extract_host_links(pages), seeds.filter("host <> ''"), damping, tolerance
    )
    baseline = damping * (
        host_scores.agg(expr("avg(int(is_blocked))")).first()[0] or 0.0
    )
    scored = Lookup.of(host_scores.drop("is_blocked")).attach_to(
        apply_rules(pages, rules), ["host"]
    )
    # Round so that floating-point summation order on the cluster cannot decide a tie.
    trust, distrust = (
        F.round(coalesce(kind, lit(0.0)), 12) for kind in (TRUST, DISTRUST)
    )
    is_suspicious = distrust > greatest(trust, lit(round(baseline, 12)))
    link_verdict = when((distrust >= min_distrust) & is_suspicious, BLOCK).otherwise(
        ALLOW
    )
    return scored.withColumns(
        {"verdict": coalesce("verdict", link_verdict), TRUST: trust, DISTRUST: distrust}
    )


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``.

    The last two come from the longest matching rule and are null if no rule matches.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"a rule's verdict must be {ALLOW} or {BLOCK}")
    url = coalesce("url", lit(""))
    parsed = pages.select(
        "page_id",
        _extract_host(url).alias("host"),
        regexp_extract(url, PATH_PATTERN, 1).alias("path"),
    )
    rule_matches = [
        when(
            concat(lit("."), "host").endswith(f".{rule.host}")
            & col("path").startswith(rule.path),
            struct(lit(rule.name).alias("rule"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    no_match = lit(None).cast("struct<rule: string, verdict: string>")
    with_rule = parsed.withColumn("ruling", coalesce(*rule_matches, no_match))
    return with_rule.select(*parsed.columns, "ruling.*")


def derive_seed_hosts(
    pages: DataFrame,
    rules: Sequence[Rule],
    blocked_words: Sequence[str] = BLOCKED_WORDS,
) -> DataFrame:
    """Derive seed hosts for a crawl that has no curated host lists.

    A host is distrusted if its name contains one of ``blocked_words`` or the rules block most of
    its pages. Otherwise, it is trusted if the rules allow most of its pages.
    """
    hosts = (
        apply_rules(pages, rules)
        .groupBy("host")
        .agg(
            *(
                (2 * count_if(col("verdict") == verdict) > count("*")).alias(verdict)
                for verdict in (ALLOW, BLOCK)
            )
        )
    )
    keywords = lit(list(blocked_words)).cast("array<string>")
    has_blocked_word = arrays_overlap(split("host", "[^a-z]+"), keywords)
    kind = when(has_blocked_word | col(BLOCK), DISTRUST).when(col(ALLOW), TRUST)
    return hosts.select("host", kind.alias("kind")).dropna()


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Return a ``source`` to ``target`` edge for each host that a page's anchor tags link to."""
    targets = array_distinct(regexp_extract_all("html", lit(LINK_HOST_PATTERN), 1))
    links = pages.select(
        _extract_host(col("url")).alias("source"), explode(targets).alias("target")
    )
    return links.filter("source <> ''").withColumn(
        "target", _ascii_lower(col("target"))
    )


def _extract_host(url: Column) -> Column:
    return _ascii_lower(regexp_extract(url, HOST_PATTERN, 1))


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
