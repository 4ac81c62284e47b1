"""URL filtering with explicit rules and a character n-gram likelihood ratio as the fallback.

Separate Markov models with Witten-Bell smoothing are trained on allowed and blocked URLs. Rare
n-grams are pruned and their probability mass is moved to the lower-order context, so the effective
order depends on how often a context was observed.

Each higher-order context multiplies a character's probability by two factors: one that depends only
on the context, and one that depends on both the context and the character. A URL's log-likelihood
is therefore a sum of n-gram weights, and scoring under both models takes a single join and sum.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.calibration import Calibration, calibrate
from tickloom.llm.rows import ROW_KEY, hash_fraction, row_key
from tickloom.sources.folders import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_START, _END = "\x02", "\x03"

# Uniform base probability, used for characters that a model has not seen.
_UNSEEN_CHAR_PROBABILITY = 1 / 256


class Rule(NamedTuple):
    """An allow or block rule that matches a host, its subdomains and a ``path`` prefix."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlModel:
    """A ``weight`` per ``ngram`` (positive favours allowing) and the score calibration."""

    weights: DataFrame
    order: int
    calibration: Calibration


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return ``page_id``, ``url``, ``host``, ``path``, the matching ``rule`` and its ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters
    lowercased. The path continues up to a ``?`` or ``#``. Both are empty if the URL is null or has
    no ``://``. The longest matching rule takes precedence, and block rules win ties. If no rule
    matches, ``rule`` and ``verdict`` are null.
    """
    host, path = (
        F.regexp_extract(_url_or_empty(), _HOST_AND_PATH, group) for group in (1, 2)
    )
    host = F.translate(host, ascii_uppercase, ascii_lowercase)
    parsed_urls = pages.select("page_id", "url", host.alias("host"), path.alias("path"))

    def match_rule(rule: Rule) -> Column:
        host_matches = F.concat(F.lit("."), "host").endswith(f".{rule.host}")
        fields = F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias(
            "verdict"
        )
        return F.when(
            host_matches & F.col("path").startswith(rule.path), F.struct(*fields)
        )

    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
    )
    no_match = F.lit(None).cast("struct<rule:string,verdict:string>")
    rule_results = parsed_urls.withColumn(
        "outcome", F.coalesce(*map(match_rule, sorted_rules), no_match)
    )
    return rule_results.select(*parsed_urls.columns, "outcome.*")


def fit_url_model(
    examples: DataFrame,
    order: int = 4,
    min_share: float = 1e-5,
    held_out_share: float = 0.2,
) -> UrlModel:
    """Fit a model on rows of ``page_id``, ``url`` and ``verdict``, ignoring null verdicts.

    Contexts have up to ``order`` characters. An n-gram is retained if its count is at least two
    and at least ``min_share`` of the model's character count. A model therefore has at most
    ``(order + 1) / min_share`` n-grams regardless of the number of URLs, and can be broadcast.

    ``held_out_share`` of the distinct URLs are held out to calibrate the score. Unless they include
    both verdicts, the model allows every URL.
    """
    label = (F.col("verdict") == ALLOW).alias("good")
    labelled = examples.select(*_page_key(), "url", label).filter(
        F.col("good").isNotNull()
    )
    is_held_out = hash_fraction("url") < held_out_share
    has_target_char = (F.col("end") > 0) & (F.col("ngram") != "")
    ngrams = _extract_ngrams(labelled.filter(~is_held_out), order).filter(
        has_target_char
    )
    weights = materialize(
        _compute_weights(
            materialize(ngrams.groupBy("good", "ngram").count()), min_share
        )
    )
    held_out_scores = _score_urls(labelled.filter(is_held_out), weights, order)
    return UrlModel(weights, order, calibrate(held_out_scores))


def filter_urls(
    pages: DataFrame, rules: Sequence[Rule], model: UrlModel | None = None
) -> DataFrame:
    """Classify each row's URL. If no ``model`` is given, fit one using rule verdicts as labels.

    Returns ``page_id``, ``host``, ``path`` and ``rule`` as in :func:`apply_rules`, plus:

    - ``verdict``: the rule's verdict if one matches, otherwise the more likely class;
    - ``score``: the per-character log-likelihood ratio of the allow model to the block model;
    - ``allow_probability``: the calibrated score.

    A null URL is scored as an empty string. Duplicate rows and null or duplicate ids are supported.
    """
    rule_results = apply_rules(pages, rules)
    model = model or fit_url_model(rule_results)
    scores = _score_urls(pages.select(*_page_key(), "url"), model.weights, model.order)
    scored = rule_results.select("*", *_page_key()).join(scores, ROW_KEY)
    predicted_verdict = F.when(
        model.calibration.accepts(F.col("score")), ALLOW
    ).otherwise(BLOCK)
    return scored.select(
        "page_id",
        "host",
        "path",
        "rule",
        F.coalesce("verdict", predicted_verdict).alias("verdict"),
        "score",
        model.calibration.probability(F.col("score")).alias("allow_probability"),
    )


def _url_or_empty() -> Column:
    return F.coalesce("url", F.lit(""))


def _page_key() -> list[Column]:
    return row_key("page_id", ["url"])


def _extract_ngrams(urls: DataFrame, order: int) -> DataFrame:
    """Explode each URL into n-grams of up to ``order + 1`` characters.

    URLs are padded with start and end markers, and ``end`` is the index of the last character of
    ``ngram``. The empty n-gram is the zero-order context, so it occurs once per predicted
    character, which excludes the start marker.
    """
    sanitized_url = F.translate(_url_or_empty(), _START + _END, "\ufffd\ufffd")
    characters = F.split(F.concat(F.lit(_START), sanitized_url, F.lit(_END)), "")
    end, length = F.col("end"), F.col("length")
    lengths = F.sequence((end == 0).cast("int"), F.least(end, F.lit(order)) + 1)
    return (
        urls.withColumn("characters", characters)
        .withColumn("end", F.explode(F.sequence(F.lit(0), F.size("characters") - 1)))
        .withColumn("length", F.explode(lengths))
        .withColumn(
            "ngram", F.array_join(F.slice("characters", end + 2 - length, length), "")
        )
        .drop("url", "characters", "length")
    )


def _compute_weights(counts: DataFrame, min_share: float) -> DataFrame:
    """Smooth and prune both models' counts and return the log-factor difference per n-gram."""
    count = F.col("count")
    ngram = F.col("ngram")
    escape = F.col("escape")
    char_totals = (
        counts.filter(F.length(ngram) == 1)
        .groupBy("good")
        .agg(F.sum(count).alias("size"))
    )
    counts = counts.join(F.broadcast(char_totals), "good").withColumns(
        {
            "context": F.left(ngram, F.length(ngram) - 1),
            "stays": count >= F.greatest(F.lit(2), min_share * F.col("size")),
        }
    )
    # Witten-Bell: reserve one count for backoff per distinct character that follows a context.
    contexts = materialize(
        counts.groupBy("good", "context")
        .agg(
            F.sum(count + 1).alias("mass"),
            F.sum(F.when(F.col("stays"), count)).alias("staying"),
        )
        .filter(F.col("staying").isNotNull())
        .withColumn("escape", 1 - F.col("staying") / F.col("mass"))
    )
    ngram_probs = materialize(
        counts.filter("stays")
        .join(F.broadcast(contexts), ["good", "context"])
        .select("good", "ngram", (count / F.col("mass")).alias("direct"), "escape")
    )
    ngram_factors = _with_backoff_probability(ngram_probs).select(
        "good",
        "ngram",
        (1 + F.col("direct") / (escape * F.col("shorter"))).alias("factor"),
    )
    factors = ngram_factors.union(contexts.select("good", "context", "escape"))
    sign = F.when(F.col("good"), 1).otherwise(-1)
    return factors.groupBy("ngram").agg(F.sum(sign * F.log("factor")).alias("weight"))


def _with_backoff_probability(ngram_probs: DataFrame) -> DataFrame:
    """Add ``shorter``, the probability of an n-gram's last character at the next lower order."""
    suffixes = ngram_probs.select(
        "good",
        F.col("ngram").alias("ending"),
        F.struct("direct", "escape").alias("step"),
    )
    # An n-gram is never more frequent than its suffixes, so none of them have been pruned.
    backoff_chains = (
        ngram_probs.withColumn(
            "length", F.explode(F.sequence(F.lit(1), F.length("ngram")))
        )
        .withColumn("ending", F.right("ngram", "length"))
        .join(F.broadcast(suffixes), ["good", "ending"])
        .groupBy(*ngram_probs.columns)
        .agg(F.sort_array(F.collect_list(F.struct("length", "step"))).alias("chain"))
    )
    backoff_prob = F.aggregate(
        F.slice("chain.step", 1, F.size("chain") - 1),
        F.lit(_UNSEEN_CHAR_PROBABILITY),
        lambda acc, step: step.direct + step.escape * acc,
    )
    return backoff_chains.select(*ngram_probs.columns, backoff_prob.alias("shorter"))


def _score_urls(urls: DataFrame, weights: DataFrame, order: int) -> DataFrame:
    """Score ``url``, grouping by the other columns. Duplicate rows do not affect the mean."""
    weighted_ngrams = _extract_ngrams(urls, order).join(
        F.broadcast(weights), "ngram", "left"
    )
    score = F.sum(F.coalesce("weight", F.lit(0.0))) / F.count_if(F.col("ngram") == "")
    return weighted_ngrams.groupBy(*urls.drop("url").columns).agg(score.alias("score"))
