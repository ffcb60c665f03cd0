"""Address parsing, rules and host reputation on invented pages."""

from __future__ import annotations

from docingest.llm.url_reputation import judge_pages

RULES = {"org/": "allow", "example.org/es/": "block", "bad.com/": "block", "good.com/a": "allow"}


def parse(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1].split("?")[0].split("#")[0]
    host, slash, path = rest.partition("/")
    return "".join(c.lower() if c.isascii() else c for c in host), slash + path


def rule(host, path):
    fits = [r for r in RULES for own, rest in [(r.split("/")[0], r[r.index("/"):])]
            if (host == own or host.endswith("." + own)) and path.startswith(rest)]
    return max(fits, key=len, default=None)


def test_pages_are_judged_by_rule_then_reputation(spark):
    urls = ["http://Example.ORG/es/1", "https://a.example.org/en/1?x=/es/", "x://org/", "x://org", "borg/", "ftp://borg/", None, "", "://", "a://b://c/d",
            "http://É.org/#a/b", "http://h.org?x/y", "http://h.org#x/y", "http://x.org/a\nb?c"]
    urls += [f"http://w{i % 3}.bad.com/{i}" for i in range(60)] + ["http://w9.bad.com?q", "http://bad.com"]
    urls += [f"http://good.com/a{i}" for i in range(60)] + ["http://good.com/b", "http://other.net/"]
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)], "page_id bigint, url string, host string")
    got = {r.page_id: r for r in judge_pages(pages, RULES).collect()}
    assert len(got) == len(urls)
    for i, u in enumerate(urls):
        r = got[i]
        assert (r.host, r.path) == parse(u), u
        assert r.rule == rule(r.host, r.path)
        assert r.rule is None or r.verdict == RULES[r.rule]
    verdict = {u: got[i].verdict for i, u in enumerate(urls)}
    assert verdict["http://w9.bad.com?q"] == verdict["http://bad.com"] == "block"
    assert verdict["http://good.com/b"] == verdict["http://other.net/"] == verdict[None] == "allow"
    assert judge_pages(pages.limit(0), RULES).count() == 0
