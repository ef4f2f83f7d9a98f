"""Verdicts on page addresses against a plain reading of the rules. The addresses are made up for the tests."""

import re

import pytest

from barflow.llm.hosts import Rule, domain_and_suffix, judge_pages

RULES = [Rule("allow", "com"), Rule("block", "shop.com", "/en/"), Rule("allow", "www.shop.com", "/en/"), Rule("block", "net", "/es/")]
URLS = [
    "http://a.com/x", "https://SHOP.com/en/1?q=/en/", "http://www.shop.com/en/", "http://b.shop.com/en/9#top", "http://notshop.com/en/1",
    "http://a.com", "http://a.com?x=http://c.net/es/", "x://É.NET/es/1", None, "", "no address", "://net/es/", "http://com/\nen/", "HTTP://a.com/x",
]


def plain(url):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = found.groups() if found else ("", "")
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fitting = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fitting, key=lambda r: len(r.host + r.path), default=None)
    return host, path, best and best.host + best.path, best and best.verdict


def judged(spark, urls):
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").selectExpr("*", "'x' AS host", "1 AS pages", "2 AS rule")
    return judge_pages(pages, RULES).orderBy("page_id").collect()


def test_rules_decide_as_read(spark):
    rows = judged(spark, URLS * 2)
    assert [(r["host"], r["path"], r["rule"]) for r in rows] == [plain(u)[:3] for u in URLS * 2]
    assert all(r["verdict"] == plain(u)[3] for r, u in zip(rows, URLS * 2, strict=True) if r["rule"])
    assert {r["verdict"] for r in rows} <= {"allow", "block"}


def test_hosts_are_judged_by_their_record(spark):
    """Unruled pages: a host with many bad pages goes, its quiet neighbour too if the domain is bad, a new suffix stays."""
    urls = [f"http://bad.spam.net/es/{i}" for i in range(300)] + [f"http://good.com/{i}" for i in range(300)]
    urls += ["http://bad.spam.net/en/1", "http://new.spam.net/en/1", "http://fresh.org/en/1"]
    assert [r["verdict"] for r in judged(spark, urls)[-3:]] == ["block", "block", "allow"]


def test_little_evidence_blocks_nothing(spark):
    urls = ["http://few.net/es/1", "http://few.net/en/1", "http://unknown.org/"] + [f"http://good{i}.com/{j}" for i in range(20) for j in range(20)]
    assert [r["verdict"] for r in judged(spark, urls)[1:3]] == ["allow", "allow"]


def test_empty_table(spark):
    assert judged(spark, ["http://a.com/"])[0]["verdict"] == "allow"
    assert judge_pages(spark.createDataFrame([], "page_id long, url string"), RULES).count() == 0


@pytest.mark.parametrize("host, domain, suffix", [
    ("a.b.example.co.uk:80", "example.co.uk", "co.uk"), ("x.example.com", "example.com", "com"), ("localhost", "localhost", "localhost"),
    ("user@10.0.0.1", "10.0.0.1", "10.0.0.1"), ("", "", ""), ("co.uk", "co.uk", "co.uk")])
def test_registered_domains(spark, host, domain, suffix):
    rows = spark.createDataFrame([(host,)], "host string")
    assert tuple(rows.select(*domain_and_suffix(rows["host"])).first()) == (domain, suffix)
