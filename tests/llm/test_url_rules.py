import random
import re
from collections import Counter
from itertools import combinations

import pytest

from skyledger.frames import create_local_dataframe
from skyledger.llm import plans, url_rules
from tests.comparison import collect_sorted_rows, run_sql
from tests.llm.corpora import uses_python_worker, with_clashing_columns

HOSTS = "news shop casino free blog wiki".split()
WORDS = "pills sport tips music deals maps".split()


def generate_urls(seed, n):
    """Yield labelled URLs, blocked if the host is `casino`, or `free` with `pills` in the path."""
    rng = random.Random(seed)
    for i in range(n):
        host = rng.choice(HOSTS)
        words = rng.sample(WORDS, 2)
        blocked = host == "casino" or host == "free" and "pills" in words
        yield f"https://{host}.example/{'-'.join(words)}/{i}", blocked


def labelled(spark, rows):
    return with_clashing_columns(
        create_local_dataframe(spark, rows, "url string, blocked boolean")
    )


def make_pages_df(spark, rows):
    return with_clashing_columns(
        create_local_dataframe(spark, rows, "page_id long, url string")
    )


@pytest.fixture(scope="module")
def examples():
    """Return training examples with every 30th label flipped to add noise."""
    return [
        (url, blocked != (i % 30 == 0))
        for i, (url, blocked) in enumerate(generate_urls(0, 1500))
    ]


@pytest.fixture(scope="module")
def mined(spark, examples):
    edge_cases = [(None, True), ("https://wiki.example/", None), *[examples[0]] * 500]
    return url_rules.mine_rules(labelled(spark, examples + edge_cases))


@pytest.fixture(scope="module")
def no_rules(spark):
    return url_rules.mine_rules(labelled(spark, []))


def test_mines_minimal_rules_meeting_support_and_confidence(mined, examples):
    match_counts, supports = Counter(), Counter()
    for url, blocked in examples:
        _, host, _, *words = re.findall("[a-z]+", url)
        tokens = [f"host:{host}", "host:example", *(f"path:{word}" for word in words)]
        itemsets = [
            frozenset(c) for size in (1, 2, 3) for c in combinations(tokens, size)
        ]
        match_counts.update(itemsets)
        supports.update(itemsets * blocked)
    confident_rules = {
        rule for rule, n in supports.items() if n >= 8 and n >= 0.8 * match_counts[rule]
    }
    expected = {
        rule: (supports[rule], supports[rule] / match_counts[rule])
        for rule in confident_rules
        if not any(other < rule for other in confident_rules)
    }
    assert {frozenset(row.tokens): row[1:] for row in mined.collect()} == expected
    assert frozenset(["host:free", "path:pills"]) in expected


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_classifies_held_out_urls_correctly(spark, mined, broadcast_bytes):
    urls, labels = zip(*generate_urls(1, 400))
    classified_df = url_rules.classify_urls(
        make_pages_df(spark, enumerate(urls)), mined, (), broadcast_bytes
    )
    assert [
        v == "block"
        for _, v in collect_sorted_rows(classified_df, "page_id", "verdict")
    ] == list(labels)
    assert not uses_python_worker(classified_df)


def test_curated_rules_override_mined_rules(spark, mined):
    rows = [(1, "http://casino.example/a"), *[(None, "http://casino.example/b")] * 2]
    curated_rules = [url_rules.CuratedRule("allow", "example", "/a")]
    classified_df = url_rules.classify_urls(
        make_pages_df(spark, rows), mined, curated_rules
    )
    assert collect_sorted_rows(
        classified_df, "page_id", "rule", "verdict", "mined_rule"
    ) == [
        *[(None, None, "block", "host:casino")] * 2,
        (1, "example/a", "allow", "host:casino"),
    ]


def test_parses_urls_and_applies_longest_matching_curated_rule(spark, no_rules):
    cases = {
        None: ("", "", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "HTTP://É.Example.ORG/es/1?x#y": (
            "É.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/10": (
            "example.org",
            "/en/10",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org?to=http://com/de/": ("example.org", "", None, "allow"),
        "://com/de/\nx": ("com", "/de/\nx", "com/de/", "block"),
        "http://a.com:80/de/": ("a.com:80", "/de/", None, "allow"),
        "http://a.com/fr/"
        + "x/" * 50_000: ("a.com", "/fr/" + "x/" * 50_000, "com/fr/", "allow"),
    }
    classified_df = url_rules.classify_urls(
        make_pages_df(spark, enumerate(cases)), no_rules, plans.CURATED_URL_RULES
    )
    assert [row[1:5] for row in collect_sorted_rows(classified_df)] == list(
        cases.values()
    )


def test_long_shared_path_does_not_cause_combinatorial_explosion(spark):
    path = "/".join(a + b for a in "abcdefgh" for b in "abcdefgh")
    rows = [(f"http://bad.example/{path}/{i}", True) for i in range(20)]
    rows += [(f"http://good.example/{path}/{i}", False) for i in range(20)]
    assert collect_sorted_rows(url_rules.mine_rules(labelled(spark, rows))) == [
        (["host:bad"], 20, 1.0)
    ]


def test_rules_mined_from_long_urls_match_brute_force(spark):
    # Synthetic URLs. Each slug word has a higher block rate than `free` or `pills` alone.
    slug = [letter * 3 for letter in "abcdefghijklmn"]
    groups = [
        ("free", ["pills", *slug], True, 5),
        ("free", ["pills"], True, 4),
        ("shop", ["tips", "deals", *slug], True, 8),
        ("casino", ["maps"], True, 8),
        ("shop", ["tips", *slug], False, 3),
        ("shop", ["deals", *slug], False, 3),
        ("wiki", ["tips", "deals", *slug], False, 3),
        ("free", ["tips", "deals"], False, 20),
        ("shop", ["pills", "tips"], False, 20),
        ("shop", ["maps", "deals"], False, 20),
    ]
    rows = []
    match_counts = Counter()
    supports = Counter()
    for host, words, blocked, n in groups:
        rows += [
            (f"http://{host}.example/{'-'.join(words)}/{i}", blocked) for i in range(n)
        ]
        tokens = [f"host:{host}", "host:example", *(f"path:{word}" for word in words)]
        itemsets = [
            frozenset(c) for size in (1, 2, 3) for c in combinations(tokens, size)
        ] * n
        match_counts.update(itemsets)
        supports.update(itemsets * blocked)
    confident_rules = {
        rule for rule, n in supports.items() if n >= 8 and n >= 0.8 * match_counts[rule]
    }
    expected = {
        rule: (supports[rule], supports[rule] / match_counts[rule])
        for rule in confident_rules
        if not any(other < rule for other in confident_rules)
    }
    assert sorted(map(len, expected)) == [1, 2, 3]
    assert expected[frozenset(["host:free", "path:pills"])] == (9, 1.0)
    rules_df = url_rules.mine_rules(labelled(spark, rows))
    assert {frozenset(row.tokens): row[1:] for row in rules_df.collect()} == expected


def test_prunes_rule_confounded_by_stronger_rule(spark):
    rows = [
        (f"http://casino.example/{w}/{i}", True)
        for w in ("tips", "maps")
        for i in range(40)
    ]
    rows += [(f"http://wiki.example/tips/{i}", i == 0) for i in range(6)]
    rows += [(f"http://wiki.example/maps/{i}", False) for i in range(60)]
    assert collect_sorted_rows(url_rules.mine_rules(labelled(spark, rows))) == [
        (["host:casino"], 80, 1.0)
    ]


def test_empty_input_returns_no_rows(spark, no_rules):
    assert (
        no_rules.isEmpty()
        and url_rules.classify_urls(make_pages_df(spark, []), no_rules).isEmpty()
    )


def test_classifies_every_sample_page(spark, sample_dir):
    classified_rows = plans.url_verdicts(spark, sample_dir).collect()
    assert len(classified_rows) == run_sql(sample_dir, "FROM pages").num_rows
    verdict_by_rule = {rule.name: rule.verdict for rule in plans.CURATED_URL_RULES}
    for row in classified_rows:
        assert row.verdict == verdict_by_rule.get(
            row.rule, "block" if row.mined_rule else "allow"
        )
