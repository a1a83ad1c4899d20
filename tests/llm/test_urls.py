from trackdensity.llm.urls import filter_urls, marked_addresses

SCHEMA = "page_id long, url string, html string, host string, score string"


def judged(spark, urls, **settings):
    rows = [(k, u, None, "x", "y") for k, u in enumerate(urls)]
    return {r["page_id"]: r for r in filter_urls(spark.createDataFrame(rows, SCHEMA), **settings).collect()}


def test_longest_rule_wins_and_odd_addresses(spark):
    cases = [("https://a.org/x", "a.org", "/x", "org/", "allow"),
             ("https://www.Example.ORG/es/1?q=://b.com/de/", "www.example.org", "/es/1", "example.org/es/", "block"),
             ("https://example.org/en/17#x", "example.org", "/en/17", "example.org/en/1", "block"),
             ("http://notexample.org/es/1", "notexample.org", "/es/1", "org/", "allow"),
             ("http://b.com/fr/", "b.com", "/fr/", "com/fr/", "allow"), ("http://b.com/de/x", "b.com", "/de/x", "com/de/", "block"),
             ("http://b.com/FR/", "b.com", "/FR/", None, "allow"), ("http://a.org", "a.org", "", None, "allow"),
             ("a.org/x", "", "", None, "allow"), (None, "", "", None, "allow"), ("", "", "", None, "allow")]
    found = judged(spark, [c[0] for c in cases])
    for k, (_, *expected) in enumerate(cases):
        assert [found[k][c] for c in ("host", "path", "rule", "verdict")] == expected
    assert judged(spark, []) == {}


def test_models_reject_what_resembles_marked_hosts(spark):
    good = [f"https://{n}.example.net/en/{k}" for k in range(60) for n in ("garden", "history", "weather", "library")]
    bad = [f"https://{n}.example.net/en/{k}" for k in range(10) for n in ("casino-win", "cheap-pills", "free-casino-bets")]
    unmarked = ["https://casinowin.example.net/en/3", "https://cheappills.example.net/en/4"]
    found = judged(spark, good + bad + unmarked)
    assert [found[k]["verdict"] for k in range(len(good))] == ["allow"] * len(good)
    assert {found[k]["verdict"] for k in range(len(good), len(found))} == {"block"}


def test_more_kinds_of_junk_and_clean_farms(spark):
    clean = ["garden", "history", "oak-farm", "weather", "farm", "adult-education"]
    junk = ["quick-loans", "gambling-den", "viagra-shop", "viagrashop", "quickloans"]  # the last two hold no listed word
    urls = [f"https://{n}.example.net/en/{k}" for k in range(40) for n in clean]
    found = judged(spark, urls + [f"https://{n}.example.net/en/{k}" for k in range(10) for n in junk[:3]]
                   + [f"https://{n}.example.net/en/3" for n in junk[3:]])
    assert {found[k]["verdict"] for k in range(len(urls))} == {"allow"}
    assert {found[k]["verdict"] for k in range(len(urls), len(found))} == {"block"}


def test_given_examples_mark_domains_and_words(spark):
    examples = spark.createDataFrame([("zork.example.net", True), ("good.zork.example.net", False), ("blurb", True)], "site string, rejected boolean")
    hosts = {"a.zork.example.net": "block", "my-blurb.example.net": "block", "good.zork.example.net": "allow", "casino.example.net": "allow"}
    urls = [(f"https://{h}/{k}", v) for k in range(30) for h, v in hosts.items()]
    marked = {r["address"]: r["rejected"] for r in marked_addresses(spark.createDataFrame(
        [(h, "/") for h in hosts], "host string, path string"), examples).collect()}
    assert marked == {h + "/": v == "block" for h, v in hosts.items()}
    found = judged(spark, [u for u, _ in urls], examples=examples)
    assert found[0]["verdict"] == found[1]["verdict"] == "block" and found[3]["verdict"] == "allow"
