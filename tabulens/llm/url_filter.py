"""Allow or block web pages using URL rules and link-based host reputation.

Hosts whose pages the rules mostly allow are trust seeds; mostly blocked hosts are distrust seeds.
Trust propagates forward along links (Gyöngyi et al. 2004) and distrust backward (Krishnan and
Raj 2006), both via personalised PageRank. A page that matches no rule inherits its host's verdict.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulens.functions.arrays import literal_array
from tabulens.functions.draws import uniform_index
from tabulens.llm.columns import lower_ascii
from tabulens.runtime import Lookup, collect_bounded, materialize, compute_num_tasks

ALLOW, BLOCK = "allow", "block"
SIGNALS = ("trust", "distrust")

_URL_PATTERN = "://([^/?#]*)([^?#]*)"
# Comments and scripts match outside the capture group, so links inside them are skipped.
_LINKED_HOST_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)"
    r"""|a\s[^<>]*?(?<![\w-])href\s*+=\s*+["']?(?:https?:)?//([^/?#"'\s<>]++))"""
)
_HOSTS_PER_TASK = 1_000_000
_LINKS_PER_ROW = 10_000


class Rule(NamedTuple):
    """Allows or blocks pages on a host and its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class PropagationConfig:
    """Settings for score propagation and the threshold for blocking a host.

    The random walk continues with probability `damping`. Iteration stops once the fraction of each
    score left to propagate is at most `tolerance`. A host is blocked if its distrust exceeds its
    trust and is at least `least_distrust`, on a scale where the mean host score is 1.
    """

    damping: float = 0.85
    tolerance: float = 1e-4
    least_distrust: float = 0.5


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Parse `url` into `host` and `path`, and add the longest matching `rule` and its `ruling`.

    Ties are broken by the longer host, then in favour of the blocking rule.
    """

    def get_precedence(rule: Rule) -> tuple:
        return len(rule.host + rule.path), len(rule.host), rule.verdict == BLOCK

    def matches_url(rule: Column) -> Column:
        host_matches = F.endswith(
            F.expr("'.' || host"), F.concat(F.lit("."), rule["host"])
        )
        return host_matches & F.startswith("path", rule["path"])

    sorted_rules = (
        rule._asdict() for rule in sorted(rules, key=get_precedence, reverse=True)
    )
    rule_array = literal_array(
        sorted_rules, "struct<verdict: string, host: string, path: string>"
    )
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host, path = (F.regexp_extract(url, _URL_PATTERN, group) for group in (1, 2))
    return (
        pages.withColumns({"host": lower_ascii(host), "path": path})
        .withColumn("rule", F.get(F.filter(rule_array, matches_url), 0))
        .withColumns(
            {"ruling": F.col("rule.verdict"), "rule": F.expr("rule.host || rule.path")}
        )
    )


def extract_host_edges(pages: DataFrame) -> DataFrame:
    """Extract distinct (`source`, `target`) edges from `host` and `html`, excluding self-links."""
    targets = F.regexp_extract_all(
        F.col("html").cast("string"), F.lit(_LINKED_HOST_PATTERN), 1
    )
    links = pages.select("host", F.explode(F.array_distinct(targets)).alias("linked"))
    edges = links.select("host", lower_ascii(F.col("linked"))).toDF("source", "target")
    return edges.where("source != '' AND target != '' AND source != target").distinct()


def propagate_trust(
    seeds: DataFrame, edges: DataFrame, config: PropagationConfig
) -> DataFrame:
    """Compute `trust` and `distrust` per reached `host`. Each sums to 1 if it has any seeds.

    `seeds` has `signal` and `host` columns. A walk that hits a dangling node restarts at a seed.
    """
    bidirectional_expr = "stack(2, 'trust', source, target, 'distrust', target, source)"
    adjacency = edges.selectExpr(f"{bidirectional_expr} AS (signal, host, next)")
    keys = ["signal", "host"]
    row_bytes = F.octet_length("host") + 64
    degrees = Lookup.stored(
        adjacency.groupBy(*keys).agg(F.count("*").alias("degree")), row_bytes
    )
    # Salt adjacency lists into bounded chunks so that high-degree hosts do not become hot keys.
    salt = uniform_index(F.ceil(F.col("degree") / _LINKS_PER_ROW), "links", 0, "next")
    salted_groups = degrees.attach(adjacency, keys).groupBy(*keys, "degree", salt)
    adjacency = materialize(salted_groups.agg(F.collect_list("next").alias("next")))
    num_tasks = compute_num_tasks(
        seeds.sparkSession, adjacency.count() + seeds.count(), _HOSTS_PER_TASK
    )

    # `score` accumulates the visits so far, and `fresh` is the residual not yet propagated.
    state = materialize(
        seeds.selectExpr("signal", "host", "1D AS score", "1D AS fresh")
    )
    damping = config.damping
    while True:
        totals_df = state.groupBy("signal").agg(F.sum("score"), F.sum("fresh"))
        totals = collect_bounded(totals_df, len(SIGNALS), "signals")
        error_bounds = (
            residual * damping / (1 - damping) / score for _, score, residual in totals
        )
        if max(error_bounds, default=0.0) <= config.tolerance:
            break
        frontier = adjacency.join(state.where("fresh > 0"), keys)
        contribution = damping * F.col("fresh") / F.col("degree")
        messages = frontier.select(
            "signal", F.explode("next"), contribution, contribution
        )
        state = materialize(
            state.withColumn("fresh", F.lit(0.0))
            .union(messages)
            .groupBy(*keys)
            .agg(F.sum("score").alias("score"), F.sum("fresh").alias("fresh"))
            .coalesce(num_tasks)
        )

    score_sums = {signal: score for signal, score, _ in totals}
    normalized_scores = (
        (
            F.expr(f"sum(if(signal = '{name}', score, 0))") / score_sums.get(name, 1.0)
        ).alias(name)
        for name in SIGNALS
    )
    return state.groupBy("host").agg(*normalized_scores)


def classify_hosts(
    pages: DataFrame,
    rules: Sequence[Rule],
    config: PropagationConfig = PropagationConfig(),
    seeds: DataFrame | None = None,
) -> DataFrame:
    """Return `trust`, `distrust` and `host_verdict` for every crawled or linked `host`.

    Both scores are scaled to a mean of 1 across hosts. `seeds` may supply any number of additional
    seeds, each a `host` with its `signal` (trust or distrust).
    """
    labeled_pages = apply_rules(pages.select("url", "html"), rules).where("host != ''")
    signal_expr = (
        f"CASE WHEN 2 * count_if(ruling = '{ALLOW}') > count(*) THEN 'trust'"
        f" WHEN 2 * count_if(ruling = '{BLOCK}') > count(*) THEN 'distrust' END AS signal"
    )
    crawled_hosts = materialize(labeled_pages.groupBy("host").agg(F.expr(signal_expr)))
    edges = materialize(extract_host_edges(labeled_pages))
    hosts = materialize(
        crawled_hosts.select("host").union(edges.select("target")).distinct()
    )
    host_signals = crawled_hosts
    if seeds is not None:
        extra_seeds = seeds.select(lower_ascii(F.col("host")).alias("host"), "signal")
        host_signals = crawled_hosts.union(
            extra_seeds.join(hosts, "host", "left_semi")
        ).distinct()
    scores = propagate_trust(
        host_signals.where(F.col("signal").isin(*SIGNALS)), edges, config
    )

    num_hosts = hosts.count()
    is_blocked = F.expr("distrust > trust") & (
        F.col("distrust") >= config.least_distrust
    )
    return (
        hosts.join(scores, "host", "left")
        .withColumns({name: num_hosts * F.zeroifnull(name) for name in SIGNALS})
        .withColumn("host_verdict", F.when(is_blocked, BLOCK).otherwise(ALLOW))
    )


def classify_pages(
    pages: DataFrame,
    rules: Sequence[Rule],
    config: PropagationConfig = PropagationConfig(),
    seeds: DataFrame | None = None,
) -> DataFrame:
    """Return each `page_id` with its `host`, `path`, `rule`, `verdict`, `trust` and `distrust`.

    A URL that is null or lacks `://` gets an empty host and path, and is allowed. Hosts with no
    scores or equal scores are also allowed. Null HTML has no links. Each input row produces one
    output row, including duplicates and rows with a null id; empty input gives empty output.
    """
    host_verdicts = classify_hosts(pages, rules, config, seeds)
    host_lookup = Lookup.stored(host_verdicts, F.octet_length("host") + 64)
    joined = host_lookup.attach(
        apply_rules(pages.select("page_id", "url"), rules), ["host"], "left"
    )
    verdict = F.coalesce("ruling", "host_verdict", F.lit(ALLOW)).alias("verdict")
    scores = (F.zeroifnull(name).alias(name) for name in SIGNALS)
    return joined.select("page_id", "host", "path", "rule", verdict, *scores)
