import math
import re
from collections import Counter

import pytest

from tillhouse.llm import queries as Q, url_filter as U


def parts(url):
    found = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = found.groups() if found else ("", "")
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in host), path


def rule_of(host, path, rules=U.RULES):
    fits = [r for r in rules if f".{host}".endswith("." + r.text.split("/", 1)[0]) and path.startswith("/" + r.text.split("/", 1)[1])]
    return max(fits, key=lambda r: len(r.text), default=None)


def symbols(text):
    return "".join("0" if c in "0123456789" else c if c in U.SYMBOLS[:29] else "~" if ord(c) < 128 else "*" for c in text.lower())


def probability(counts, context, symbol):
    """Witten-Bell smoothing, from the shortest context up."""
    p = 1 / len(U.SYMBOLS)
    for length in range(U.CONTEXT + 1):
        after = {s: n for (c, s), n in counts.items() if c == context[len(context) - length:]}
        if after:
            p = (after.get(symbol, 0) + len(after) * p) / (sum(after.values()) + len(after))
    return p


def counted(texts):
    counts = Counter()
    for text in texts:
        padded = "^^^" + symbols(text)
        for i in range(3, len(padded)):
            for length in range(U.CONTEXT + 1):
                counts[padded[i - length:i], padded[i]] += 1
    return counts


URLS = [None, "", "no address", "http://", "http://a.org", "HTTP://A.ORG/x", "http://x.Example.org/es/1?q=/a", "https://example.org/en/12#top",
        "https://notexample.org/es/1", "http://shop.com/fr/a", "http://shop.com/de/a", "http://com/de/", "http://x.net?u=http://a.org/",
        "http://ünï.net/é/\n9", "a://b://c.org/d", "http://free.net/" + "a1/" * 3000]


def test_parts_and_rules(spark):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS)], "page_id long, url string, host string").repartition(3)
    got = {r.page_id: r for r in U.judge(pages).collect()}
    assert len(got) == len(URLS)
    for i, url in enumerate(URLS):
        rule = rule_of(*parts(url))
        assert (got[i].host, got[i].path, got[i].rule) == (*parts(url), rule and rule.text)
        assert (got[i].difference is None) == (rule is not None)
        if rule:
            assert got[i].verdict == ("allow" if rule.allow else "block")


def test_differences_equal_plain_smoothing(spark):
    allowed, blocked = ["a.org/banana", "b.org/band/7", "été.org/x"], ["spam.com/win/99", "spam.com/casino", "a.org/win"]
    ruled = spark.createDataFrame([(t.split("/")[0], "/" + t.split("/", 1)[1], t in allowed) for t in allowed + blocked],
                                  "host string, path string, allowed boolean")
    asked = spark.createDataFrame([("spam.net", "/band/5"), ("q", ""), ("", ""), ("spam.net", "/band/5")], "host string, path string")
    a, b = counted(allowed), counted(blocked)
    got = {r.host + r.path: r.difference for r in U.scored(asked, U.train(ruled)).collect()}
    assert len(got) == 3 and got[""] == 0
    for text in ("spam.net/band/5", "q"):
        padded = "^^^" + symbols(text)
        ratios = [math.log(probability(b, padded[i - 3:i], padded[i]) / probability(a, padded[i - 3:i], padded[i]))
                  for i in range(3, len(padded))]
        assert got[text] == pytest.approx(sum(ratios) / len(ratios))


def test_without_ruled_addresses_all_are_allowed(spark):
    schema = "page_id long, url string"
    assert U.judge(spark.createDataFrame([], schema)).count() == 0
    pages = spark.createDataFrame([(1, "http://a.net/x"), (2, None), (None, "http://a.net/x"), (None, "http://a.net/x")], schema)
    assert sorted((r.page_id or 0, r.verdict) for r in U.judge(pages).collect()) == [(0, "allow"), (1, "allow"), (2, "allow")]


def test_models_tell_unseen_addresses_apart(spark):
    """Made-up sites: what rules block sells things, what they allow are articles."""
    good, bad = ["history", "science", "essays", "letters"], ["casino", "bets", "pills", "jackpot"]
    rows = [(f"http://s{i % 7}.{'org' if kind is good else 'com'}/{'' if kind is good else 'de/'}{kind[i % 4]}/{i}") for i in range(200) for kind in (good, bad)]
    asked = [f"http://new.net/{kind[i % 4]}/{i}" for i in range(20) for kind in (good, bad)]
    pages = spark.createDataFrame(list(enumerate(rows + asked)), "page_id long, url string")
    verdicts = {r.page_id: r.verdict for r in U.judge(pages).where("rule IS NULL").collect()}
    right = [verdicts[len(rows) + i] == ("allow", "block")[i % 2] for i in range(len(asked))]
    assert sum(right) >= 0.9 * len(right)


def test_query_over_whole_table(spark, sf001):
    urls = {r.page_id: r.url for r in Q.table(spark, sf001, "pages").collect()}
    got = Q.judged_addresses(spark, sf001).collect()
    assert sorted(r.page_id for r in got) == sorted(urls)
    for r in got:
        rule = rule_of(*parts(urls[r.page_id]))
        assert (r.host, r.path, r.rule) == (*parts(urls[r.page_id]), rule and rule.text)
