from collections import Counter, defaultdict
from math import log
from random import Random

import pytest

from footfall.llm.jobs import URL_RULES
from footfall.llm.urls import Rule, apply_rules, filter_urls, fit_url_model
from tests.llm.support import pages, random_text
from tests.support import make_dataframe, values


def page_rows(spark, urls):
    return pages(spark, [(page_id, url, None) for page_id, url in enumerate(urls)])


def generate_urls(seeds):
    for seed in seeds:
        rng = Random(seed)
        section = rng.choice(["news", "docs"])
        spam_word = rng.choice(["win", "free"])
        yield f"https://{random_text(seed, 1)}.example/{section}/{random_text(-seed, 1)}", "allow"
        yield f"http://{spam_word}-{seed}.example/?id={rng.getrandbits(30)}", "block"


def test_applies_longest_rule_matching_whole_domain_labels(spark):
    expected = {
        "https://WWW.Example.COM/en/a?b#c": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        "https://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "https://awww.example.com/en/x": (
            "awww.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        "https://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "://net/es/\nx://y": ("net", "/es/\nx://y", "net/es/", "block"),
        "https://É.com?/en/": ("É.com", "", None, None),
        "https://example.com:80/": ("example.com:80", "/", None, None),
        "https://telecom/": ("telecom", "/", None, None),
        "example.com/en/": ("", "", None, None),
        None: ("", "", None, None),
    }
    actual = apply_rules(page_rows(spark, expected), URL_RULES).collect()
    assert {row.url: row[2:] for row in actual} == expected


def test_scores_match_reference_model_and_classify_unseen_urls(spark):
    model = fit_url_model(
        make_dataframe(spark, "url string, verdict string", generate_urls(range(300)))
    )
    successor_counts = {"allow": defaultdict(Counter), "block": defaultdict(Counter)}
    for row in model.counts.collect():
        for verdict, contexts in successor_counts.items():
            for start in range(model.order + 1) if row[verdict] else ():
                contexts[row.gram[start:-1]][row.gram[-1]] += row[verdict]

    def mean_log_likelihood(url, verdict):
        padded = "\x02" * model.order + (url or "") + "\x03"
        total = 0
        for end in range(model.order, len(padded)):
            prob = 1 / 256
            for length in range(model.order + 1):
                counts = successor_counts[verdict][padded[end - length : end]]
                if counts.total() >= model.min_context:
                    prob = (counts[padded[end]] + len(counts) * prob) / (
                        counts.total() + len(counts)
                    )
            total += log(prob)
        return total / (len(padded) - model.order)

    unseen_rows = [
        *generate_urls(range(1000, 1050)),
        *((url, None) for url in (None, "", "é🙂\n", "ab" * 20_000)),
    ]
    actual = model.score(
        make_dataframe(spark, "url string, verdict string", unseen_rows)
    ).collect()
    assert len(actual) == len(unseen_rows)
    for url, verdict, log_ratio, block_prob in actual:
        assert log_ratio == pytest.approx(
            mean_log_likelihood(url, "block") - mean_log_likelihood(url, "allow"),
            abs=1e-8,
        )
        assert verdict is None or abs(block_prob - (verdict == "block")) < 0.2


def test_falls_back_to_model_only_when_no_rule_matches(spark):
    suffixes = {"allow": ".good/", "block": ".bad/"}
    urls = [
        url.replace(".example/", suffixes[verdict])
        for url, verdict in generate_urls(range(100))
    ]
    unmatched_urls = [*generate_urls([500, 500, 501])]
    allowlisted_spam_url = "http://win-1.good/?id=123456"
    rules = [Rule("allow", "good", "/"), Rule("block", "bad", "/")]
    urls += [allowlisted_spam_url, None, *dict(unmatched_urls), *dict(unmatched_urls)]
    actual = filter_urls(page_rows(spark, urls), rules).collect()
    assert sorted(row.page_id for row in actual) == list(range(len(urls)))
    assert {
        (row.url, row.verdict) for row in actual if row.url and not row.rule
    } == set(unmatched_urls)
    assert [row.verdict for row in actual if row.url == allowlisted_spam_url] == [
        "allow"
    ]


def test_model_trained_on_single_class_blocks_nothing(spark):
    result_df = filter_urls(
        page_rows(spark, ["http://a.net/es/", "http://a.net/es", None]), URL_RULES
    )
    assert values(result_df, "page_id", "verdict") == [
        (0, "block"),
        (1, "allow"),
        (2, "allow"),
    ]
