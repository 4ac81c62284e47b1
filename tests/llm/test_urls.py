"""Test URL rules, and check character n-gram models against a reference. URLs are synthetic."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

from tests.llm.corpus import index_by_id, run_sql, table, write_corpus
from tests.support import assert_rows, make_df
from tickloom.llm.queries import URL_RULE_VERDICTS_SQL, URL_RULES, url_verdicts
from tickloom.llm.urls import apply_rules, filter_urls, fit_url_model

EXAMPLE_SCHEMA = "page_id bigint, url string, verdict string"

URL_RULE_CASES = {
    "HTTP://WWW.Example.ORG/en/12?q#f": (
        "www.example.org",
        "/en/12",
        "example.org/en/1",
        "block",
    ),
    "https://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
    "https://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
    "https://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
    "https://example.org?to=/es/": ("example.org", "", None, None),
    "x://com/de/a://b\n": ("com", "/de/a://b\n", "com/de/", "block"),
    "https://É.com:80/fr/": ("É.com:80", "/fr/", None, None),
    "example.org/es/": ("", "", None, None),
    "": ("", "", None, None),
    None: ("", "", None, None),
}


def make_pages_df(spark, urls):
    return table(
        spark, "pages", [(page_id, url, None) for page_id, url in enumerate(urls)]
    )


def generate_labelled_urls(seed: int, count: int) -> list[tuple]:
    rng = random.Random(seed)
    words = {
        "allow": ["library", "science", "history", "garden", "recipe", "museum"],
        "block": ["casino", "jackpot", "pills", "bonus", "bets", "xxx"],
    }
    return [
        (
            page_id,
            "https://{}-{}.example/{}/{}".format(
                *rng.choices(words[verdict], k=3), page_id
            ),
            verdict,
        )
        for page_id, verdict in enumerate(rng.choices(list(words), k=count))
    ]


def log_likelihood(
    url: str | None, training_urls: list[str], order: int, min_frequency: float
) -> float:
    counts_by_context = defaultdict(Counter)
    for text in (f"\x02{training_url}\x03" for training_url in training_urls):
        for end in range(1, len(text)):
            for start in range(max(end - order, 0), end + 1):
                counts_by_context[text[start:end]][text[end]] += 1
    min_count = max(2, min_frequency * counts_by_context[""].total())
    text, total = f"\x02{url or ''}\x03", 0.0
    for end in range(1, len(text)):
        probability = 1 / 256
        for start in range(end, max(end - order, 0) - 1, -1):
            if counts := counts_by_context[text[start:end]]:
                frequent_counts = Counter(
                    {char: n for char, n in counts.items() if n >= min_count}
                )
                normalizer = counts.total() + len(counts)
                probability = (
                    frequent_counts[text[end]]
                    + (normalizer - frequent_counts.total()) * probability
                ) / normalizer
        total += math.log(probability)
    return total / (len(text) - 1)


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    actual_df = apply_rules(make_pages_df(spark, URL_RULE_CASES), URL_RULES).drop(
        "page_id"
    )
    assert_rows(
        actual_df, [(url, *expected) for url, expected in URL_RULE_CASES.items()]
    )


def test_score_is_log_likelihood_ratio_of_smoothed_models(spark):
    examples = generate_labelled_urls(1, 200)
    model = fit_url_model(
        make_df(spark, examples, EXAMPLE_SCHEMA), 3, 0.002, held_out_share=0
    )
    urls = [
        *URL_RULE_CASES,
        *(row[1] for row in generate_labelled_urls(2, 10)),
        "https://ü/" + "bets😀" * 4000,
    ]
    allowed, blocked = (
        [u for _, u, v in examples if v == verdict] for verdict in ("allow", "block")
    )
    expected = [
        (
            page_id,
            log_likelihood(url, allowed, 3, 0.002)
            - log_likelihood(url, blocked, 3, 0.002),
        )
        for page_id, url in enumerate(urls)
    ]
    assert_rows(
        filter_urls(make_pages_df(spark, urls), [], model).select("page_id", "score"),
        expected,
    )


def test_model_classifies_held_out_urls_with_high_confidence(spark):
    model = fit_url_model(
        make_df(spark, generate_labelled_urls(1, 600), EXAMPLE_SCHEMA)
    )
    held_out = generate_labelled_urls(2, 200)
    predictions = index_by_id(
        filter_urls(make_pages_df(spark, [row[1] for row in held_out]), [], model)
    )
    for page_id, _, verdict in held_out:
        assert predictions[page_id]["verdict"] == verdict
        assert (
            abs(predictions[page_id]["allow_probability"] - (verdict == "allow")) < 0.15
        )


def test_rule_verdicts_match_reference_sql(spark, sample_dir, tmp_path):
    edge_case_pages = [
        (page_id, url, None) for url in URL_RULE_CASES for page_id in (None, 1, 1)
    ]
    for corpus_dir in sample_dir, write_corpus(tmp_path, {"pages": edge_case_pages}):
        verdicts_df = url_verdicts(spark, corpus_dir).filter(
            "verdict IN ('allow', 'block')"
        )
        rule_verdicts_df = verdicts_df.selectExpr(
            "page_id", "host", "path", "rule", "nvl2(rule, verdict, NULL)"
        )
        assert_rows(
            rule_verdicts_df.toDF(*verdicts_df.columns[:5]),
            run_sql(URL_RULE_VERDICTS_SQL, corpus_dir),
        )
