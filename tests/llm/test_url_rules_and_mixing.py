import random

import pytest

from riverbed.llm import mixing, url_rules

RULES = (
    url_rules.UrlRule("org", "/", "allow"),
    url_rules.UrlRule("example.org", "/es/", "block"),
    url_rules.UrlRule("com", "/de/", "block"),
)


def judged(df, **options):
    return {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_urls(df, RULES, **options).collect()}


def test_longest_rule_wins_with_subdomains(table):
    urls = [
        "https://WWW.Example.ORG/es/1?x=/y#z",
        "http://example.org/en",
        "http://notexample.org/es/1",
        "http://a.com/de/",
        "http://a.com/DE/",
        "ftp://org",
        "no address",
        None,
        "http://x.org?q=://com/de/",
    ]
    rows = judged(table(list(enumerate(urls)), "page_id long, url string"))
    assert rows == {
        0: ("www.example.org", "/es/1", "example.org/es/", "block"),
        1: ("example.org", "/en", "org/", "allow"),
        2: ("notexample.org", "/es/1", "org/", "allow"),
        3: ("a.com", "/de/", "com/de/", "block"),
        4: ("a.com", "/DE/", None, "block"),  # learned: the only known page of this host is blocked
        5: ("org", "", None, "allow"),
        6: ("", "", None, "allow"),
        7: ("", "", None, "allow"),
        8: ("x.org", "", None, "allow"),
    }


def test_learned_combinations_judge_the_rest(table):
    rows = [(i, f"http://shop{i % 7}.com/de/{i}") for i in range(60)] + [(100 + i, f"http://s{i % 7}.org/en/{i}") for i in range(60)]
    rows += [(300, "http://new.net/de/5"), (301, "http://new.net/en/5"), (302, "http://new.net/fr/5")]
    found = judged(table([(i, u, "old") for i, u in rows], "page_id long, url string, verdict string"))
    assert [found[i][2:] for i in (300, 301, 302)] == [(None, "block"), (None, "allow"), (None, "allow")]


def test_the_whole_path_counts(table):
    long = "a" * 70
    rows = [(i, f"http://shop{i % 7}.com/de/{i}/x/stars/{long}b") for i in range(60)]
    rows += [(100 + i, f"http://s{i % 7}.org/en/{i}/x/rivers/{long}c") for i in range(60)]
    rows += [(300, "http://new.net/fr/5/y/stars"), (301, "http://new.net/fr/5/y/rivers"), (302, f"http://new.net/1/2/3/4/{long}b"), (303, f"http://new.net/1/2/3/4/{long}c")]
    found = judged(table(rows, "page_id long, url string"))
    assert [found[i][3] for i in (300, 301, 302, 303)] == ["block", "allow", "block", "allow"]


def test_deep_common_paths(table):
    """Forty shared parts have 2 to the power of 40 combinations."""
    deep = "/".join(f"p{i}" for i in range(40))
    rows = [(i, f"http://a.com/de/{deep}/{i}") for i in range(20)] + [(30, "http://b.net/x/p0"), (31, "http://b.net/x/y/z")]
    found = judged(table(rows, "page_id long, url string"))
    assert (found[30][3], found[31][3]) == ("block", "allow")


def test_no_urls(table):
    assert judged(table([], "page_id long, url string")) == {}


def test_every_landed_page_has_a_verdict(spark, sf):
    rows = url_rules.page_verdicts(spark, sf).collect()
    assert len(rows) == spark.read.parquet(f"{sf}/pages.parquet").count()
    assert {r.verdict for r in rows} == {"allow", "block"}


def corpus(n=400):
    """Made-up texts of two domains with their own words, three quarters of them about rivers."""
    rng = random.Random(1)
    words = {"rivers": "water bank flow bridge boat".split(), "stars": "orbit light moon comet dust".split()}
    names = ["rivers" if i % 4 else "stars" for i in range(n)]
    return [(i, " ".join(rng.choice(words[d]) for _ in range(rng.randint(5, 60))), d) for i, d in enumerate(names)]


@pytest.mark.parametrize("least", [0.0, 1.0])
def test_rates_reach_the_target_shares(table, least):
    rows = corpus()
    df = table([(i, t, "x") for i, t, _ in rows], "doc_id long, text string, mix_rate string")
    labelled = table([(t, d) for _, t, d in rows[:100]], "text string, domain string")
    mixed = mixing.with_mixing_rates(df, labelled, {"rivers": 0.5, "stars": 0.5}, least=least).collect()
    assert len(mixed) == len(rows) and min(r.mix_rate for r in mixed) >= least
    truth = {i: d for i, _, d in rows}
    assert all(r.mix_domain == truth[r.doc_id] for r in mixed)
    tokens = {d: sum(r.mix_rate * r.mix_tokens for r in mixed if truth[r.doc_id] == d) for d in ("rivers", "stars")}
    assert abs(tokens["stars"] / sum(tokens.values()) - 0.5) < 0.03


def test_rare_domain_reaches_its_share(table):
    """Stars have about 0.5% of the texts, and only a small part of the labelled ones."""
    rows = corpus(8000)
    rows = [r for r in rows if r[2] == "rivers" or r[0] % 200 == 0]
    labelled = table([(t, d) for _, t, d in rows], "text string, domain string")
    model = mixing.fit_domains(labelled, max_rows=200)
    assert model is not None and mixing.domain_names(model) == ["rivers", "stars"]
    df = table([(i, t) for i, t, _ in rows], "doc_id long, text string")
    mixed = mixing.with_mixing_rates(df, labelled, {"rivers": 0.85, "stars": 0.15}).collect()
    truth = {i: d for i, _, d in rows}
    tokens = {d: sum(r.mix_rate * r.mix_tokens for r in mixed if truth[r.doc_id] == d) for d in ("rivers", "stars")}
    assert abs(tokens["stars"] / sum(tokens.values()) - 0.15) < 0.02


def test_missed_targets_are_told(table):
    rows = corpus()
    labelled = table([(t, d) for _, t, d in rows], "text string, domain string")
    df = table([(i, t) for i, t, _ in rows], "doc_id long, text string")
    with pytest.warns(UserWarning, match="stars: .* instead of 0.900"):
        mixing.with_mixing_rates(df, labelled, {"rivers": 0.1, "stars": 0.9}, least=0.5, most=1.0)
    with pytest.warns(UserWarning, match="moons: no labelled texts"):
        mixing.with_mixing_rates(df, labelled, {"rivers": 0.5, "stars": 0.4, "moons": 0.1})


def test_mixing_odd_rows(table):
    docs = table([(1, None), (2, ""), (None, "water")], "doc_id long, text string")
    one = table([("water", "rivers"), (None, "stars"), ("dust", None)], "text string, domain string")
    assert [r.mix_rate for r in mixing.with_mixing_rates(docs, one, {"rivers": 1.0}).collect()] == [1.0, 1.0, 1.0]
    labelled = table([(t, d) for _, t, d in corpus(40)], "text string, domain string")
    assert len(mixing.with_mixing_rates(docs, labelled, {"rivers": 0.5, "stars": 0.5}).collect()) == 3
    assert mixing.with_mixing_rates(docs.limit(0), labelled, {"rivers": 0.5, "stars": 0.5}).count() == 0


def test_copies_follow_the_rate(spark):
    from pyspark.sql import functions as F

    n = spark.range(20_000).select(mixing.copies(F.lit(2.25), F.col("id")).alias("n"))
    assert n.distinct().count() == 2
    assert abs(n.agg(F.avg("n")).first()[0] - 2.25) < 0.02
