"""Url parts and rules by hand, and verdicts learned from labelled pages."""

from __future__ import annotations

from collections import Counter

import pytest

from meterflow.llm import url_reputation

CASES = {
    None: ("", "", None, "allow"),
    "no scheme": ("", "", None, "allow"),
    "http://A.Com": ("a.com", "", None, "allow"),
    "http://a.com/?x#y": ("a.com", "/", "com/", "allow"),
    "http://example.com/en/x?q=/z": ("example.com", "/en/x", "example.com/en/", "block"),
    "http://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
    "http://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
    "http://b.WWW.example.com/en/": ("b.www.example.com", "/en/", "www.example.com/en/", "allow"),
    "x://É.net/es/#a/b": ("É.net", "/es/", "net/es/", "block"),
    "x://net?/es/": ("net", "", None, "allow"),
    "a://b://c/d": ("b:", "//c/d", None, "allow"),
}


def test_parts_and_rules(spark, saved):
    root = saved("pages", [(i, url, None) for i, url in enumerate(CASES)], "page_id long, url string, html string")
    saved("labels", [], "doc_id long, quality int, toxic int")
    got = {r["page_id"]: r for r in url_reputation.judged_pages(spark, root).collect()}
    for i, case in enumerate(CASES.values()):
        assert tuple(got[i][c] for c in ("host", "path", "rule", "verdict")) == case


def test_a_host_is_blocked_only_on_evidence(spark):
    hosts = {"bad.site.org": (40, 36), "new.fresh.org": (1, 1), "good.other.org": (60, 1), "rest.some.com": (300, 6)}
    pages, labels = [], []
    for host, (labelled, bad) in hosts.items():
        for n in range(labelled):
            pages.append((len(pages), f"http://{host}/{n}", "extra"))
            labels.append((len(labels), n < bad))
        pages.append((100_000 + len(pages), f"http://{host}/unlabelled", "extra"))
    got = url_reputation.filter_urls(spark.createDataFrame(pages, "page_id long, url string, bad string"),
                                     spark.createDataFrame(labels, "page_id long, bad boolean")).collect()
    assert len(got) == len(pages)
    assert {r["host"] for r in got if r["verdict"] == "block"} == {"bad.site.org"}
    rate = {r["host"]: r["bad_rate"] for r in got}
    assert rate["good.other.org"] < rate["new.fresh.org"] < 1


def test_domains_below_two_part_suffixes(spark):
    """A host with few labels follows its own domain, not all of co.uk."""
    hosts = {f"{n}.bad.co.uk": (40, 38) for n in range(8)} | {f"www.good{n}.co.uk": (40, 0) for n in range(40)}
    hosts |= {"new.bad.co.uk": (1, 1), "new.good1.co.uk": (1, 0)}
    pages = [(host, n < bad) for host, (labelled, bad) in hosts.items() for n in range(labelled)]
    got = url_reputation.filter_urls(
        spark.createDataFrame([(i, f"http://{host}/") for i, (host, _) in enumerate(pages)], "page_id long, url string"),
        spark.createDataFrame([(i, bad) for i, (_, bad) in enumerate(pages)], "page_id long, bad boolean")).collect()
    assert {r["host"] for r in got if r["verdict"] == "block"} == {h for h in hosts if h.endswith(".bad.co.uk")}


def test_no_pages(spark, saved):
    root = saved("pages", [], "page_id long, url string, html string")
    saved("labels", [(1, 0, 0), (1, None, 0)], "doc_id long, quality int, toxic int")
    assert url_reputation.judged_pages(spark, root).count() == 0


def plain_parts(url):
    """Host and path of a url by string methods alone."""
    rest = (url or "").partition("://")[2]
    end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:end])
    return host, rest[end:].split("?")[0].split("#")[0]


def plain_rule(host, path, rules):
    """Verdict and text of the longest rule that fits, found label by label."""
    best = (None, None)
    for verdict, text in rules:
        rule_host, rule_path = text.split("/", 1)
        labels = rule_host.split(".")
        if host.split(".")[-len(labels):] == labels and path.startswith("/" + rule_path):
            best = max(best, (verdict, text), key=lambda r: len(r[1] or ""))
    return best


def plain_rates(seen):
    """Posterior (a, b) of every host from (host, bad or None) per page, level by level."""
    def parents(host):
        labels = host.split(".")
        size = 2 if ".".join(labels[-2:]) in url_reputation.TWO_PART_SUFFIXES else 1
        return host, ".".join(labels[-size - 1:]), ".".join(labels[-size:])

    n, bad, above = Counter(), Counter(), {}
    for host, outcome in seen:
        names = [(level, name) for level, name in enumerate(parents(host))] + [(3, "")]
        above.update(zip(names, names[1:]))
        for name in names:
            n[name] += outcome is not None
            bad[name] += bool(outcome)
    half = 0.5 if n[3, ""] else 0.0
    posterior = {(3, ""): (bad[3, ""] + half, n[3, ""] - bad[3, ""] + 1 - half)}
    for level in (2, 1, 0):
        names = [name for name in above if name[0] == level]
        mean = {c: (posterior[above[c]][0] - bad[c]) / (sum(posterior[above[c]]) - n[c]) for c in names}
        used = [c for c in names if n[c] and 0 < mean[c] < 1]
        labelled, strength = sum(n[c] for c in used), 10.0
        if labelled > len(used):
            chi2 = sum((bad[c] - n[c] * mean[c]) ** 2 / n[c] / mean[c] / (1 - mean[c]) for c in used)
            overlap = (chi2 - len(used)) / (labelled - len(used))
            strength = min(max(1 / overlap - 1, 1.0), 1000.0) if overlap > 0 else 1000.0
        posterior |= {c: (mean[c] * strength + bad[c], (1 - mean[c]) * strength + n[c] - bad[c]) for c in names}
    return {name: ab for (level, name), ab in posterior.items() if level == 0}


def test_whole_table_against_plain_python(spark, small_root):
    pages = spark.read.parquet(f"{small_root}/pages.parquet").select("page_id", "url").collect()
    outcomes = {}
    for page, quality in spark.read.parquet(f"{small_root}/labels.parquet").select("doc_id", "quality").collect():
        if page is not None and quality is not None:
            outcomes[page] = outcomes.get(page, False) or quality == 0
    parts = {r["page_id"]: plain_parts(r["url"]) for r in pages}
    rates = plain_rates([(plain_parts(r["url"])[0], outcomes.get(r["page_id"])) for r in pages])
    got = url_reputation.judged_pages(spark, small_root).collect()
    assert sorted(r["page_id"] for r in got) == sorted(r["page_id"] for r in pages)
    for r in got:
        host, path = parts[r["page_id"]]
        verdict, rule = plain_rule(host, path, url_reputation.PATH_RULES)
        a, b = rates[host]
        low = max(a / (a + b) - 1.64 * (a * b / (a + b + 1)) ** 0.5 / (a + b), 0.0)
        assert (r["host"], r["path"], r["rule"]) == (host, path, rule)
        assert (r["bad_rate"], r["bad_rate_low"]) == pytest.approx((a / (a + b), low))
        assert r["verdict"] == (verdict or ("block" if low > 0.3 else "allow"))
