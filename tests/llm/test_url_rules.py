import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from blotter.llm.url_rules import BLOCKED_GLOBS, RULES, GlobAutomaton, canonical, host_and_path, judge_urls, read_globs


def as_pattern(glob):
    parts = re.findall(r"\*\*|\*|[^*]", glob, re.S)
    return re.compile("".join({"**": "(?s:.*)", "*": "[^/]*", "?": "[^/]"}.get(p, re.escape(p)) for p in parts))


@settings(max_examples=400, deadline=None)
@given(st.lists(st.text("ab/*?é", max_size=30), min_size=1, max_size=12), st.lists(st.text("ab/é\nz", max_size=12), min_size=1, max_size=6))
def test_automaton_agrees_with_regular_expressions(globs, strings):
    globs = [re.sub(r"\*{3,}", "**", g) for g in globs]
    got = GlobAutomaton(globs).match(strings)
    assert got.tolist() == [[bool(as_pattern(g).fullmatch(s)) for g in globs] for s in strings]


def plain_verdict(url):
    host, path = host_and_path(url)
    fit = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    if fit:
        best = max(fit, key=lambda r: len(r.name))
        return best.name, best.verdict
    return None, "block" if any(as_pattern(g).fullmatch(f".{host}{path}") for g in BLOCKED_GLOBS) else "allow"


def test_verdicts_of_odd_urls(spark):
    urls = [
        None, "", "no scheme/de/", "http://", "http://Example.ORG/es/1", "http://example.org/en/12", "http://example.org/en/2", "http://org/",
        "http://org", "http://org?x=/", "http://a.com/fr/?q", "http://a.com/de/x", "http://a.com/DE/x", "http://xcom/de/", "http://a.net/x.org/es/",
        "http://cheap-pills.example.net/a", "http://a.net/pills", "ftp://a.net/f.exe#x", "x://y://z.com/de/", "http://a.net/" + "é/" * 40_000,
        "http://a.com/de/x",
    ]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, verdict string")
    rows = judge_urls(pages).collect()
    assert {r.page_id: (r.rule, r.verdict) for r in rows} == {i: plain_verdict(u) for i, u in enumerate(urls)}
    assert {(r.host, r.path) for r in rows if r.page_id < 3} == {("", "")}
    assert judge_urls(pages.limit(0)).count() == 0


def test_spellings_of_a_url_are_blocked_alike(spark):
    same = [
        ("https://cheap-pills.example.net", "*pills*/**"), ("https://cheap-pills.example.net?x=1", "*pills*/**"), ("https://cheap-pills.example.net/", "*pills*/**"),
        ("http://a.net/SETUP.EXE", "**.exe"), ("http://a.net/setup%2Eex%65", "**.exe"), ("http://a.net/Login", "**/login"), ("http://a.net/%6Cogin", "**/login"),
        ("http://a.net/a%2Flogin", None), ("http://a.net/Prose", None), ("https://cheap-pills.example.net:443", "*pills*/**"),
        ("http://a.net/x/../login/.", "**/login/**"), ("http://a.net/./%2e/wp-admin/x", "**/wp-admin/**"), ("http://a.net/login/..", None),
    ]
    rows = judge_urls(spark.createDataFrame([(u,) for u, _ in same], "url string")).collect()
    assert {(r.url, r.pattern) for r in rows} == set(same)
    assert {r.path for r in rows} >= {"", "/SETUP.EXE", "/setup%2Eex%65"}


def test_canonical_paths():
    paths = {"/a/./b": "/a/b", "/a/../b": "/b", "/../a": "/a", "/a/..": "/", "/a/.": "/a/", "/a/...": "/a/...", "/.well-known/x": "/.well-known/x", "": "/", "//a/..//": "///"}
    assert {path: canonical("A.net.:80", path).removeprefix("a.net") for path in paths} == paths


def test_thousands_of_globs_from_a_file(spark, tmp_path):
    rng = random.Random(2)
    globs = {"*." + "".join(rng.choices("abc", k=6)) + rng.choice([".net/**", "*/**", ".net/?/*"]) for _ in range(4000)}
    (tmp_path / "globs.txt").write_text("# a comment\n\n" + "\n".join(f" {g}" for g in sorted(globs)))
    blocked = read_globs(spark, str(tmp_path / "globs.txt"))
    assert set(blocked) == globs
    urls = ["".join(rng.choices("abc", k=6)) + rng.choice([".net/", ".net/a/b", "x.net/"]) for _ in range(60)]
    rows = judge_urls(spark.createDataFrame([(f"http://{u}",) for u in urls], "url string"), (), blocked).collect()
    patterns = [as_pattern(g) for g in blocked]
    assert {r.url: r.verdict == "block" for r in rows} == {f"http://{u}": any(p.fullmatch(f".{u}") for p in patterns) for u in urls}
