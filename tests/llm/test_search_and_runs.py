"""Periodic runs, ranked search and URL verdicts against plain Python, on made-up rows."""

import random
from hashlib import sha256

import pytest

from tests.llm import plain
from voucher.llm import jobs, periodic, ranked, url_filter


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with periodic stretches, nulls, blanks, copies and a long one."""
    rng = random.Random(3)
    rows = [None, "", " \n", "one", "ab " * 11, "ab " * 12, "a b\tc\n" * 40, "É é É é " * 5, "The cat, the CAT; the-cat 9 lives"]
    for i in range(60):
        words = [rng.choice("moth lamp Stone Über river 7 x,y".split()[: 2 + i % 6]) for _ in range(rng.choice([5, 13, 40, 150]))]
        a, p = rng.randrange(len(words)), rng.randint(1, 20)
        rows.append(" ".join(words[:a] + [words[a + (k - a) % min(p, len(words) - a)] for k in range(a, len(words))]))
    return list(enumerate([*rows, rows[-1], " ".join(str(rng.randrange(300)) for _ in range(700)) * 4]))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(d, t, "own", 1) for d, t in texts], "doc_id long, text string, runs string, score int").repartition(3).cache()


def test_runs_match_a_comparison_at_every_distance(docs, texts):
    found = {r["doc_id"]: r for r in periodic.collapse_runs(docs).collect()}
    report = {r["doc_id"]: r for r in jobs.periodic_runs(docs).collect()}
    assert len(found) == len(report) == len(texts)
    for d, text in texts:
        words = (text or "").split()
        runs = plain.periodic_runs(words)
        gone = {i for s, n, q in runs for i in range(s + q, s + n)}
        left = " ".join(w for i, w in enumerate(words) if i not in gone)
        assert ([tuple(r) for r in found[d]["runs"]], found[d]["collapsed"], found[d]["text"]) == (runs, left, text)
        top = min(runs, key=lambda r: (-r[1], r[0], r[2])) if runs else None
        listed = "".join(f"{s},{n},{q}\n" for s, n, q in runs)
        best = (*top, 1000 * top[1] // top[2]) if top else (None,) * 4
        assert tuple(report[d])[1:] == (len(runs), *best, sha256(listed.encode()).hexdigest(), sha256(left.encode()).hexdigest())


def test_runs_longer_than_the_longest_block(monkeypatch):
    import numpy as np

    monkeypatch.setattr(periodic, "LONGEST_BLOCK", 8)
    rng = np.random.default_rng(1)
    words = np.concatenate((np.tile(rng.integers(0, 9, 150), 3), rng.integers(0, 2, 60)))
    runs = periodic.find_runs(periodic.Transform(), words, np.array([500, 10]))
    assert [tuple(r[1:]) for r in runs.tolist()] == sorted(plain.periodic_runs(words[:500].tolist()), key=lambda r: r[:2])


def test_ranks_match_scores_of_every_document(spark, docs, texts, monkeypatch):
    monkeypatch.setattr(ranked, "WIDTH", 16)  # sketches in which terms collide
    monkeypatch.setattr(ranked, "ROWS", 7)
    items = [(1, "moth lamp lamp"), (2, "STONE über 7 9 the"), (3, None), (4, ""), (5, "nowhere found"), (6, "x y cat"), (None, "river"), (1, "moth lamp lamp")]
    queries = spark.createDataFrame(items, "item_id int, text string")
    want = plain.ranked(texts, items[:7], 5)
    for block_bytes in (1_000_000, 20):
        found = ranked.rank_documents(docs, queries, limit=5, block_bytes=block_bytes).collect()
        assert sorted(map(tuple, found), key=repr) == sorted(want, key=repr)


def test_search_of_empty_tables(spark, docs):
    none = spark.createDataFrame([], "item_id int, text string")
    some = spark.createDataFrame([(1, "moth")], "item_id int, text string")
    assert ranked.rank_documents(docs, none).count() == ranked.rank_documents(docs.limit(0), some).count() == 0
    assert jobs.periodic_runs(docs.limit(0)).count() == 0


def test_rules_decide_by_host_and_path(spark):
    made = {
        "https://A.com/x": ("a.com", "/x", "com/", "allow"), "http://m.Example.com/en/1?q=2#t": ("m.example.com", "/en/1", "example.com/en/", "block"),
        "https://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"), "ftp://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://b.net/es/4": ("b.net", "/es/4", "net/es/", "block"), "http://b.net/ES/4": ("b.net", "/ES/4", None, None), "http://c.com?u=http://d.net/es/": ("c.com", "", None, None),
        "b.net/es/": ("", "", None, None), "": ("", "", None, None), None: ("", "", None, None), "x://": ("", "", None, None),
    }
    pages = spark.createDataFrame([(i, u, "own", "own") for i, u in enumerate(made)], "page_id int, url string, host string, prediction string")
    found = {r["page_id"]: r for r in url_filter.judge_urls(pages).collect()}
    for i, want in enumerate(made.values()):
        assert tuple(found[i])[1:4] == want[:3] and found[i]["verdict"] in ((want[3],) if want[3] else ("allow", "block"))
    assert url_filter.judge_urls(pages.limit(0)).count() == 0
    assert {r["verdict"] for r in url_filter.judge_urls(pages, rules=[]).collect()} == {"allow"}


def test_trees_know_blocked_urls_by_their_form(spark):
    rng = random.Random(8)

    def url(spam):  # made up for the test
        name = "".join(rng.choices("abcdefgh", k=6))
        if spam:
            return f"http://buy-{name}-{rng.randrange(10**6)}.shop{rng.randrange(9)}.example/{rng.randrange(10**8)}?" + "&".join(f"r{i}={rng.randrange(999)}" for i in range(4))
        return f"https://{name}.example/{'/'.join(rng.choices(['news', 'moths', 'about'], k=2))}" + ("?page=2" if rng.random() < 0.3 else "")

    rows = [(i, url(i % 3 == 0), int(i % 3 == 0)) for i in range(900)]
    host, path = url_filter.host_and_path(url_filter.F.col("url"))
    table = spark.createDataFrame(rows, "id int, url string, blocked int").withColumns({"host": host, "path": path})
    model = url_filter.learn_urls(table.where("id < 600"))
    judged = model.blocked(table.where("id >= 600")).collect()
    assert sum(r["prediction"] == r["blocked"] for r in judged) >= 0.95 * len(judged) == 285
