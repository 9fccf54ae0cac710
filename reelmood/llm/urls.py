"""URL filtering based on explicit rules and empirical Bayes host reputation.

Each host's bad-page rate has a beta prior centered on the rate of its registered domain. Domain
priors are centered on the suffix rate, and suffix priors on the global rate. The prior strength at
each level is estimated from the data. Hosts with few or no labelled pages are therefore shrunk
toward their parent's rate, while hosts with many stay close to their observed rate.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    call_function,
    coalesce,
    col,
    concat_ws,
    count_if,
    desc,
    explode,
    greatest,
    least,
    length,
    lit,
    log,
    regexp_count,
    regexp_extract,
    regexp_replace,
    struct,
    substring_index,
    translate,
    when,
    zeroifnull,
)

from reelmood.llm.corpus import settle, settled
from reelmood.skew.keyed import join_skewed

# Common multi-label public suffixes. Pass the full public suffix list for real crawls.
COMPOUND_SUFFIXES = (
    "ac.uk",
    "co.in",
    "co.jp",
    "co.nz",
    "co.uk",
    "com.au",
    "com.br",
    "org.uk",
)
# Keywords that flag a page as spam when found in its text or URL.
SPAM_WORDS = ("adult", "bets", "casino", "pills", "porn", "spam", "viagra")

# Candidate prior strengths (page pseudo-counts), and the fallback when there is no data to fit.
PRIOR_STRENGTH_GRID = [2 ** (half / 2) for half in range(21)]
DEFAULT_PRIOR_STRENGTH = 10.0

_GRID_CELLS = 96
_MIN_RATE = 1e-9
_LEVELS = ("suffix", "domain", "host")
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_MARKUP = r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<[^<>]*>|&#?\w{1,10};"


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, matching the prefix ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""


def label_pages(pages: DataFrame, spam_words: Sequence[str] = SPAM_WORDS) -> DataFrame:
    """Label unreviewed pages using content heuristics, returning ``url`` and ``bad``.

    A page is bad if its URL or visible text contains one of ``spam_words``, or if over 5% of that
    text is symbols. The label is null when ``html`` is null.
    """
    page_text = pages.select("url", regexp_replace("html", _MARKUP, " ").alias("text"))
    spam_pattern = "|".join(rf"\Q{word}\E" for word in spam_words) or "(?!)"
    spam = concat_ws(" ", "url", "text").rlike(rf"(?i)\b(?:{spam_pattern})\b")
    noisy = 20 * regexp_count("text", lit("[#*$%&|!]")) > length("text")
    return page_text.select(
        "url", when(col("text").isNotNull(), spam | noisy).alias("bad")
    )


@dataclass(frozen=True)
class UrlFilter:
    """Classifies URLs by the longest matching rule, falling back to host reputation.

    A host is blocked if its bad-page rate exceeds ``max_bad_rate`` with posterior probability
    ``confidence``. Ties between rules of equal length are broken by list order.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased. The
    path runs to the next ``?`` or ``#`` and is never truncated. A null URL or one without ``://``
    has an empty host and path, and is scored as that host. Duplicate rows are counted and
    classified individually, ids may be null, and extra columns are ignored. Without outcomes, only
    rules can block a URL. Empty input returns an empty result.
    """

    rules: Sequence[Rule] = ()
    max_bad_rate: float = 0.5
    confidence: float = 0.95
    compound_suffixes: Sequence[str] = COMPOUND_SUFFIXES

    def __post_init__(self) -> None:
        if not 0.5 <= self.confidence < 1:
            raise ValueError("confidence must be at least 0.5 and below 1")

    def judge(self, pages: DataFrame, outcomes: DataFrame) -> DataFrame:
        """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and host scores per page.

        ``pages`` has ``page_id`` and ``url``. ``outcomes`` has ``url`` and the boolean ``bad``,
        where null means unknown. The scores are ``bad_rate`` (the posterior mean) and
        ``bad_rate_floor`` (the lower credible bound).
        """
        urls = pages.select(
            "page_id", _host().alias("host"), _url_part(2).alias("path")
        )
        host_reputation = self.reputation(urls.select("host"), outcomes)
        reputation_verdict = when(col("bad_rate_floor") > self.max_bad_rate, "block")
        return (
            join_skewed(urls, host_reputation, ["host"])
            .withColumn("fit", self._fitting_rule())
            .select(
                "page_id",
                "host",
                "path",
                "fit.rule",
                coalesce("fit.verdict", reputation_verdict, lit("allow")).alias(
                    "verdict"
                ),
                "bad_rate",
                "bad_rate_floor",
            )
        )

    @settled
    def reputation(self, hosts: DataFrame, outcomes: DataFrame) -> DataFrame:
        """Compute counts, ``bad_rate`` and ``bad_rate_floor`` per ``host`` in either input."""
        counts = settle(
            outcomes.select(_host().alias("host"), "bad")
            .unionByName(hosts.select("host"), allowMissingColumns=True)
            .groupBy("host")
            .agg(F.count("bad").alias("n_pages"), count_if("bad").alias("n_bad"))
            .withColumns(self._ancestors())
        )
        totals = [zeroifnull(F.sum(name)).alias(name) for name in ("n_pages", "n_bad")]
        n_pages, n_bad = counts.agg(*totals).first()
        root = {
            "prior_rate": lit((n_bad + 1) / (n_pages + 2)),
            "parent_pages": lit(n_pages),
        }
        nodes = _with_posterior(
            counts.groupBy(_LEVELS[0]).agg(*totals).withColumns(root)
        )
        for depth in range(1, len(_LEVELS)):
            parent_keys = list(_LEVELS[:depth])
            parents = nodes.select(*parent_keys, "bad_rate", "n_pages").toDF(
                *parent_keys, *root
            )
            children = counts.groupBy(*parent_keys, _LEVELS[depth]).agg(*totals)
            nodes = _with_posterior(join_skewed(children, parents, parent_keys))
        lower_bound = beta_lower_bound(col("alpha"), col("beta"), self.confidence)
        return nodes.select(
            *reversed(_LEVELS),
            "n_pages",
            "n_bad",
            "bad_rate",
            lower_bound.alias("bad_rate_floor"),
        )

    def _ancestors(self) -> dict[str, Column]:
        """Extract the suffix and registered domain of ``host``. An IP address is its own domain."""
        hostname = regexp_replace(substring_index("host", "@", -1), r"\.?(:\d*)?\z", "")
        is_ip = hostname.rlike(r"\A(\[.*\]|[\d.]+)\z")
        n_suffix_labels = lit(1)
        for count in sorted(
            {suffix.count(".") + 1 for suffix in self.compound_suffixes}
        ):
            is_listed = substring_index(hostname, ".", -count).isin(
                list(self.compound_suffixes)
            )
            n_suffix_labels = when(is_listed, count).otherwise(n_suffix_labels)

        def take_last_labels(count: Column) -> Column:
            return call_function("substring_index", hostname, lit("."), -count)

        return {
            "suffix": when(is_ip, "").otherwise(take_last_labels(n_suffix_labels)),
            "domain": when(is_ip, hostname).otherwise(
                take_last_labels(n_suffix_labels + 1)
            ),
        }

    def _fitting_rule(self) -> Column:
        host, path = col("host"), col("path")
        matches = [
            when(
                ((host == rule.host) | host.endswith(f".{rule.host}"))
                & path.startswith(rule.path),
                struct(
                    lit(rule.host + rule.path).alias("rule"),
                    lit(rule.verdict).alias("verdict"),
                ),
            )
            for rule in sorted(self.rules, key=lambda rule: -len(rule.host + rule.path))
        ]
        return coalesce(*matches, lit(None).cast("struct<rule:string,verdict:string>"))


def beta_lower_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    """Approximate the ``1 - confidence`` quantile of a beta distribution.

    The density is integrated in log-odds space, on a grid that is finest around the mode.
    """

    def quantiles(alphas: pa.Array, betas: pa.Array) -> pa.Array:
        a = alphas.to_numpy()[:, None]
        b = betas.to_numpy()[:, None]
        scale = np.minimum(np.sqrt(1 / a + 1 / b), 1)
        grid_limit = np.arcsinh(12 * (scale + 1 / a + 1 / b) / scale)
        edges = np.log(a / b) + scale * np.sinh(
            grid_limit * np.linspace(-1, 1, _GRID_CELLS + 1)
        )
        midpoints = (edges[:, 1:] + edges[:, :-1]) / 2
        log_density = a * midpoints - (a + b) * np.logaddexp(0, midpoints)
        mass = np.exp(log_density - log_density.max(axis=1, keepdims=True)) * np.diff(
            edges
        )
        remaining = (
            (1 - confidence) * mass.sum(axis=1, keepdims=True)
            - mass.cumsum(axis=1)
            + mass
        )
        cell_fractions = np.clip(remaining, 0, mass + 1e-300) / (mass + 1e-300)
        log_odds = edges[:, 0] + (cell_fractions * np.diff(edges)).sum(axis=1)
        return pa.array(np.exp(-np.logaddexp(0, -log_odds)))

    return arrow_udf(quantiles, "double")(alpha, beta)


def _url_part(group: int) -> Column:
    return regexp_extract(coalesce("url", lit("")), _HOST_AND_PATH, group)


def _host() -> Column:
    return translate(_url_part(1), string.ascii_uppercase, string.ascii_lowercase)


def _with_posterior(nodes: DataFrame) -> DataFrame:
    """Add each node's posterior shape parameters (``alpha``, ``beta``) and mean (``bad_rate``)."""
    clipped_rate = least(greatest("prior_rate", lit(_MIN_RATE)), lit(1 - _MIN_RATE))
    nodes = settle(nodes.withColumn("prior_rate", clipped_rate))
    alpha, beta = _posterior(lit(_fit_prior_strength(nodes)))
    return nodes.withColumns(
        {"alpha": alpha, "beta": beta, "bad_rate": alpha / (alpha + beta)}
    )


def _fit_prior_strength(nodes: DataFrame) -> float:
    """Grid-search for the prior strength that maximizes a level's marginal likelihood.

    Excludes nodes without labelled siblings, whose counts equal their parent's, and nodes with at
    most one labelled page, which carry no information about dispersion.
    """
    n_pages = col("n_pages")
    strength = col("strength")
    prior = strength * col("prior_rate"), strength * (1 - col("prior_rate"))
    log_evidence = F.sum(_log_beta(*_posterior(strength)) - _log_beta(*prior))
    best = (
        nodes.filter((n_pages > 1) & (n_pages < col("parent_pages")))
        .withColumn("strength", explode(lit(PRIOR_STRENGTH_GRID)))
        .groupBy(strength)
        .agg(log_evidence.alias("evidence"))
        .orderBy(desc("evidence"), strength)
        .first()
    )
    return best.strength if best else DEFAULT_PRIOR_STRENGTH


def _posterior(strength: Column) -> tuple[Column, Column]:
    prior_rate = col("prior_rate")
    n_bad = col("n_bad")
    return strength * prior_rate + n_bad, strength * (1 - prior_rate) + (
        col("n_pages") - n_bad
    )


def _log_beta(a: Column, b: Column) -> Column:
    """Approximate the log-beta function, up to a constant, using a shifted Stirling series."""

    def log_gamma(x: Column) -> Column:
        return (
            (x + 2.5) * log(x + 3) - x + 1 / (12 * (x + 3)) - log(x * (x + 1) * (x + 2))
        )

    return log_gamma(a) + log_gamma(b) - log_gamma(a + b)
