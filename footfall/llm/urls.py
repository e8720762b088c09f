"""URL filtering with explicit rules and a character language-model fallback for unmatched URLs.

Two variable-order Markov models with Witten-Bell smoothing are trained, one on allowed URLs and one
on blocked URLs. A URL's score is its per-character log-likelihood ratio, which Platt scaling fitted
on held-out URLs converts to a block probability (Platt, 1999). Counts, probabilities and scores are
all DataFrames, so the models can be arbitrarily large.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm.stages import StageStore, broadcast_if_small
from footfall.operators.grouping import union_by_name
from footfall.operators.lookup import lookup

ALLOW, BLOCK = VERDICTS = ("allow", "block")

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_START, _END = "\x02", "\x03"
_ALPHABET_SIZE = 256
_CALIBRATION_FOLDS = 5
_SCORE_STEPS = 100
# Log ratios are summed as fixed-point integers so the result is independent of summation order.
_FIXED_POINT_UNIT = 1e-9


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the prefix `path`."""

    verdict: str
    host: str
    path: str

    def fits(self) -> Column:
        in_domain = F.concat(F.lit("."), "host").endswith(f".{self.host}")
        return in_domain & F.col("path").startswith(self.path)


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return `page_id`, `url`, `host`, `path`, and the longest matching `rule` and its `verdict`.

    The host follows the first `://` and is ASCII-lowercased. Host and path are empty if the URL is
    null or has no `://`. Rule and verdict are null if no rule matches. Ties in rule length are
    broken by the longer host, then by the earlier rule.
    """
    url = F.coalesce("url", F.lit(""))
    host, path = (
        F.regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    host = F.translate(host, _UPPER, _UPPER.lower())
    parsed_urls = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    matches = [
        F.when(rule.fits(), F.lit([rule.host + rule.path, rule.verdict]))
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.host + rule.path), -len(rule.host))
        )
    ]
    best_match = F.coalesce(*matches, F.lit(None).cast("array<string>"))
    return parsed_urls.select(
        "*", best_match[0].alias("rule"), best_match[1].alias("verdict")
    )


@dataclass(frozen=True)
class UrlModel:
    """Character n-gram models of allowed and blocked URLs.

    `counts` holds the per-verdict count of each `gram` of `order` + 1 characters. A model backs off
    to a shorter context when it has seen a context fewer than `min_context` times.
    """

    counts: DataFrame
    order: int
    min_context: int
    slope: float = 1.0
    intercept: float = 0.0

    def score(self, urls: DataFrame) -> DataFrame:
        """Add the per-character `log_ratio` and the `block_chance` of each row's full `url`.

        A null URL is treated as empty. Existing columns with either name are overwritten.
        """
        stages = StageStore(urls.sparkSession)
        ngrams = _extract_char_ngrams(urls.select("url"), self.order)
        ratios = stages.keep(
            self._log_ratios(ngrams.select("gram").distinct(), stages), "ratios"
        )
        scores = lookup(ngrams, broadcast_if_small(ratios), ["gram"], "inner").groupBy(
            "url_digest"
        )
        scores = scores.agg(
            (F.sum("ratio") * _FIXED_POINT_UNIT / F.count("*")).alias("log_ratio")
        )
        block_prob = 1 / (1 + F.exp(-self.slope * F.col("log_ratio") - self.intercept))
        df = urls.drop("log_ratio", "block_chance").select(
            F.struct("*").alias("row"), _hash_url()
        )
        df = lookup(df, scores, ["url_digest"])
        return df.select("row.*", "log_ratio", block_prob.alias("block_chance"))

    def _log_ratios(self, requested: DataFrame, stages: StageStore) -> DataFrame:
        """Return the block/allow log-likelihood ratio of each requested n-gram's last character."""
        grouped = union_by_name(
            self.counts, requested.withColumn("wanted", F.lit(True))
        ).groupBy("gram")
        sums = [
            F.coalesce(F.sum(verdict), F.lit(0)).alias(verdict) for verdict in VERDICTS
        ]
        ngrams = stages.keep(
            grouped.agg(*sums, F.max("wanted").alias("wanted")), "grams"
        )
        length = F.explode(F.sequence(F.lit(1), F.lit(self.order + 1)))
        suffixes = ngrams.withColumn("length", length).withColumn(
            "ending", F.right("gram", "length")
        )

        # Window partitions stay small: each context has at most one row per character.
        context_window = Window.partitionBy(F.left("ending", F.col("length") - 1))
        smoothing_terms = []
        for verdict in VERDICTS:
            total = F.sum(verdict).over(context_window)
            num_types = F.count_if(F.col(verdict) > 0).over(context_window)
            has_support = total >= max(self.min_context, 1)
            char_prob = F.when(
                has_support, F.col(verdict) / (total + num_types)
            ).otherwise(0.0)
            escape_prob = F.when(
                has_support, num_types / (total + num_types)
            ).otherwise(1.0)
            smoothing_terms.append(
                F.struct(char_prob.alias("own"), escape_prob.alias("escape")).alias(
                    verdict
                )
            )
        suffix_stats = suffixes.groupBy("ending", "length").agg(*sums)
        suffix_stats = suffix_stats.select(
            "ending", F.struct("length", *smoothing_terms).alias("step")
        )

        backoff_chains = lookup(
            suffixes.where("wanted").select("gram", "ending"),
            suffix_stats,
            ["ending"],
            "inner",
        )
        backoff_chains = backoff_chains.groupBy("gram").agg(
            F.sort_array(F.collect_list("step")).alias("steps")
        )

        def compute_probability(verdict: str) -> Column:
            def interpolate(lower_order_prob, step):
                return step[verdict]["own"] + step[verdict]["escape"] * lower_order_prob

            return F.aggregate("steps", F.lit(1 / _ALPHABET_SIZE), interpolate)

        log_ratio = F.log(compute_probability(BLOCK) / compute_probability(ALLOW))
        return backoff_chains.select(
            "gram", F.rint(log_ratio / _FIXED_POINT_UNIT).cast("long").alias("ratio")
        )


def fit_url_model(
    labelled_urls: DataFrame, order: int = 4, min_context: int = 3
) -> UrlModel:
    """Fit a model on the distinct `url` values whose `verdict` is allow or block.

    One fifth of the URLs, selected by hash, is held out for calibration and the rest is used for
    training. If the holdout set lacks either class, the block probability is the sigmoid of the
    raw score.
    """
    examples = labelled_urls.select("url", "verdict").where(
        F.col("verdict").isin(*VERDICTS)
    )
    is_holdout = F.pmod(F.xxhash64("url"), F.lit(_CALIBRATION_FOLDS)) == 0
    counts = (
        F.count_if(F.col("verdict") == verdict).alias(verdict) for verdict in VERDICTS
    )
    counts = (
        _extract_char_ngrams(examples.where(~is_holdout), order)
        .groupBy("gram")
        .agg(*counts)
    )
    model = UrlModel(
        StageStore(labelled_urls.sparkSession).keep(counts, "url-model"),
        order,
        min_context,
    )

    score_bin = F.rint(F.col("log_ratio") * _SCORE_STEPS) / _SCORE_STEPS
    scores = model.score(examples.where(is_holdout).distinct())
    histogram = scores.groupBy(score_bin, F.col("verdict") == BLOCK).count().collect()
    if len({is_blocked for _, is_blocked, _ in histogram}) < 2:
        return model
    slope, intercept = _fit_platt_scaling(*np.array(sorted(histogram), float).T)
    return replace(model, slope=slope, intercept=intercept)


def filter_urls(
    pages: DataFrame, rules: Sequence[Rule], block_threshold: float = 0.5
) -> DataFrame:
    """Return the `apply_rules` and `UrlModel.score` columns, with a `verdict` for every row.

    The models are trained on the URLs that match a rule. An unmatched URL is blocked only if its
    block probability is strictly above `block_threshold`. Unless the rules yield examples of both
    classes, all unmatched URLs are allowed. Duplicate rows are preserved and get identical results.
    Empty input returns no rows.
    """
    labelled_urls = StageStore(pages.sparkSession).keep(
        apply_rules(pages, rules), "ruled"
    )
    has_both_classes = labelled_urls.select(
        "verdict"
    ).dropna().distinct().count() == len(VERDICTS)
    should_block = F.lit(has_both_classes) & (F.col("block_chance") > block_threshold)
    verdict = F.coalesce("verdict", F.when(should_block, BLOCK).otherwise(ALLOW))
    return (
        fit_url_model(labelled_urls).score(labelled_urls).withColumn("verdict", verdict)
    )


def _hash_url() -> Column:
    return F.unhex(F.md5(F.coalesce("url", F.lit("")))).alias("url_digest")


def _extract_char_ngrams(urls: DataFrame, order: int) -> DataFrame:
    """Explode each distinct row's `url`, padded with start and end markers, into n-grams."""
    padded = F.concat(F.lit(_START * order), "url", F.lit(_END))
    ngrams = F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{order + 1}}}))."))
    distinct_urls = urls.fillna({"url": ""}).distinct().select("*", _hash_url())
    return distinct_urls.withColumn("gram", F.explode(ngrams)).drop("url")


def _fit_platt_scaling(
    scores: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and intercept with Newton's method.

    Platt's smoothed targets prevent divergence when the classes are separable.
    """
    positives = weights @ labels
    negatives = weights @ (1 - labels)
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    features = np.column_stack([scores, np.ones_like(scores)])

    def compute_loss(coefs):
        return weights @ (
            np.logaddexp(0, features @ coefs) - targets * (features @ coefs)
        )

    coefs = np.zeros(2)
    for _ in range(100):
        probs = (1 + np.tanh(features @ coefs / 2)) / 2
        hessian = (
            features.T * weights * probs * (1 - probs)
        ) @ features + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, features.T @ (weights * (probs - targets)))
        while compute_loss(coefs - step) > compute_loss(coefs):
            step /= 2
        coefs -= step
    return float(coefs[0]), float(coefs[1])
