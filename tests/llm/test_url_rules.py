from adledger.llm.url_rules import Rule, judge_urls

URLS = {
    "https://m.Example.NET/en/5?x=1": ("m.example.net", "/en/5", "example.net/en/", "allow"),
    "https://example.net/de/5#a": ("example.net", "/de/5", "net/", "block"),
    "http://badexample.com/de/1": ("badexample.com", "/de/1", None, "allow"),
    "http://a.b.example.com/de/": ("a.b.example.com", "/de/", "example.com/de/", "block"),
    "http://example.com/de": ("example.com", "/de", None, "allow"),
    "http://x.org/fr/1": ("x.org", "/fr/1", "org/fr/", "allow"),
    "http://x.net": ("x.net", "", None, "allow"),
    "http://x.net?u=http://example.com/de/": ("x.net", "", None, "allow"),
    "http://shop.example.com/en/cart/": ("shop.example.com", "/en/cart/", None, "block"),
    "http://shop.example.com/en/cartoons": ("shop.example.com", "/en/cartoons", None, "allow"),
    "http://a.com/signin": ("a.com", "/signin", None, "block"),
    "http://a.com/user/login/": ("a.com", "/user/login/", None, "block"),
    "http://x.org/fr/search": ("x.org", "/fr/search", "org/fr/", "allow"),
    "no address": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_longest_site_rule_wins_then_page_rules(spark):
    urls = [*URLS, *URLS]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    rows = judge_urls(pages).collect()
    assert len(rows) == len(urls)
    for r in rows:
        assert (r.host, r.path, r.rule, r.verdict) == URLS[urls[r.page_id]]


def test_spam_words_block_as_whole_tokens_of_the_host(spark):
    # Made-up hosts.
    spam = ["m.casino-win.example.com", "free-bets.example.com", "www.cheap-pills.example.com", "x-adult.example.com"]
    spam += ["casino", "a.xxx", "online.poker.example.com:80"]
    clean = ["alphabets.example.com", "spills.example.com", "adult-education.example.com", "essex.example.com"]
    clean += ["pharmacy.example.com", "poker.example.com", "x.example.com", "news.example.com/casino", "a.com/cheap/pills"]
    pages = spark.createDataFrame(list(enumerate(f"http://{h}" for h in spam + clean)), "page_id long, url string")
    verdicts = {r.page_id: r.verdict for r in judge_urls(pages).collect()}
    assert [verdicts[i] for i in range(len(verdicts))] == ["block"] * len(spam) + ["allow"] * len(clean)


def test_only_fetched_rules_run(spark):
    pages = spark.createDataFrame([(1, "http://a.com/x")], "page_id long, url string")
    # Its pattern fits, but the address lacks its word.
    assert judge_urls(pages, [Rule("block", ".*", ("y",))]).collect()[0].verdict == "allow"


def test_no_pages(spark):
    assert judge_urls(spark.createDataFrame([], "page_id long, url string")).collect() == []
