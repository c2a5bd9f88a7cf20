"""Rules and trees over page addresses. All addresses are made up."""

import random

from tidemark.llm import url_filter
from tidemark.llm.url_filter import Rule

RULES = [Rule("net", "/", "block"), Rule("example.net", "/en/", "allow"), Rule("example.com", "/de/", "block"), Rule("org", "/fr/", "allow")]


def addresses(rng, n):
    """Addresses, and whether to block them: those with many digits and parameters, with one in twenty labelled wrongly."""
    rows = []
    for k in range(n):
        bad = rng.random() < 0.4
        word = lambda m: "".join(rng.choices("abcdefghij", k=m))
        if bad:
            url = f"http://{word(4)}-{rng.randint(100, 99999)}.{rng.choice(['com', 'biz'])}/{rng.randint(10**5, 10**9)}?a={k}&b={word(3)}"
        else:
            url = f"https://{word(7)}.{rng.choice(['com', 'org'])}/{word(5)}/{word(8)}" + rng.choice(["", "?page=2"])
        rows.append((k, url, bad != (rng.random() < 0.05)))
    return rows


def test_longest_rule_wins(spark, frame):
    pages = [
        (1, "http://a.b.NET/x", "a.b.net", "/x", "net/", "block"), (2, "http://www.example.net/en/1?q=/de/", "www.example.net", "/en/1", "example.net/en/", "allow"),
        (3, "http://example.net/EN/1", "example.net", "/EN/1", "net/", "block"), (4, "x://example.com/de/#top", "example.com", "/de/", "example.com/de/", "block"),
        (5, "http://myexample.com/de/", "myexample.com", "/de/", None, "allow"), (6, "http://a.org/fr", "a.org", "/fr", None, "allow"),
        (7, "net/", "", "", None, "allow"), (8, None, "", "", None, "allow"), (9, "", "", "", None, "allow"), (10, "http://a.net", "a.net", "", None, "allow"),
        (11, "a\n://Ä.ORG?x://b.net/", "Ä.org", "", None, "allow"), (11, "http://net/" + "y" * 50000, "net", "/" + "y" * 50000, "net/", "block"),
    ]
    docs = frame([p[:2] + ("x",) for p in pages], "page_id long, url string, host string")
    nothing = url_filter.learn(frame([], "url string, blocked boolean"))
    found = url_filter.judged(docs, RULES, nothing).collect()
    assert [tuple(r)[:5] for r in found] == [(p[0], *p[2:]) for p in pages]
    assert [r["blocked"] for r in url_filter.labelled_by_rules(docs, RULES).collect()] == [p[5] == "block" for p in pages if p[4]]


def test_unseen_addresses_are_judged_by_their_form(frame):
    rng = random.Random(3)
    model = url_filter.learn(frame([r[1:] for r in addresses(rng, 1500)] + [(None, True), ("x", None)], "url string, blocked boolean"), sample=1200)
    unseen = [r for r in addresses(rng, 400)]
    found = {r["page_id"]: r["verdict"] for r in url_filter.judged(frame([r[:2] for r in unseen] + [(-1, None)], "page_id long, url string"), [], model).collect()}
    right = sum((found[k] == "block") == ("-" in url) for k, url, _ in unseen)
    assert right >= 0.97 * len(unseen) and len(found) == 401


def test_one_kind_of_label_decides_all(frame):
    model = url_filter.learn(frame([("http://a.b/", True), ("http://b.b/", True)], "url string, blocked boolean"))
    assert url_filter.judged(frame([(1, "x")], "page_id long, url string"), [], model).first()["verdict"] == "block"
