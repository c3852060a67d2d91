from batchmart.llm import hosts

SCHEMA = "page_id long, url string, host string, verdict int"


def judge(spark, urls, **options):
    pages = spark.createDataFrame([(k, url, "x", 0) for k, url in enumerate(urls)], SCHEMA)
    return {row.page_id: row for row in hosts.filter_urls(pages, **options).collect()}


def test_longest_fitting_rule_decides(spark):
    cases = {
        "https://A.Example.net/en/1?x": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://example.net/fr/#top": ("example.net", "/fr/", "net/", "block"),
        "http://net": ("net", "", None, "allow"),
        "x://sub.example.com/de/": ("sub.example.com", "/de/", "example.com/de/", "block"),
        "x://myexample.com/de/": ("myexample.com", "/de/", None, "allow"),
        "http://b.org/fr/?u=http://c.net/": ("b.org", "/fr/", "org/fr/", "allow"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "http://": ("", "", None, "allow"),
    }
    found = judge(spark, list(cases))
    assert {k: (r.host, r.path, r.rule, r.verdict) for k, r in found.items()} == dict(enumerate(cases.values()))


def test_host_with_mostly_blocked_pages_is_blocked_and_its_neighbours_are_not(spark):
    urls = [f"http://bad.shop.example/spam/{k}" for k in range(60)] + ["http://bad.shop.example/new"]
    urls += [f"http://good{k % 9}.other{k % 5}.example/{k}" for k in range(90)] + ["http://seen-once.example/"]
    found = judge(spark, urls, rules={"shop.example/spam/": "block"})
    assert (found[60].verdict, found[60].rule) == ("block", None)
    assert {found[k].verdict for k in range(61, len(urls))} == {"allow"}


def test_empty_table(spark):
    assert judge(spark, ["x://y"]) and hosts.filter_urls(spark.createDataFrame([], SCHEMA)).count() == 0
