"""Archives, url rules and nearest neighbours on small invented rows."""

import hashlib
import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from audience_engine.llm import neighbours, url_filter, warc
from audience_engine.llm.common import prepare


@pytest.fixture(scope="module")
def pages(spark):
    prepare(spark)
    shared, long = "<p>same é</p>" * 100, "<b>\r\n\r\nWARC/1.1\r\n</b>" * 80
    rows = [(0, "http://b.example/x", shared), (1, "http://a.example/y?q=1", "short"), (2, "http://b.example/x", "short"),
            (3, None, shared), (4, "https://a.example/y", long), (5, "no address", None), (6, "http://b.example/x", shared)]
    return spark.createDataFrame([(*r, "extra") for r in rows], "page_id long, url string, html string, archive string")


def test_archives_give_back_every_payload_in_global_order(spark, pages):
    index = warc.archive_and_index(pages, F.timestamp_seconds("page_id")).collect()
    html = {r.page_id: (r.html or "").encode() for r in pages.collect()}
    assert {r.page_id for r in index} == set(html)
    for r in index:
        assert (r.payload_bytes, r.payload_digest) == (len(html[r.page_id]), hashlib.sha1(html[r.page_id]).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 6) if r.page_id in (0, 3) else ("response", None))
    keys = [(r.url_key, r.captured_at) for r in index]
    assert keys == sorted(keys)
    assert [r.page_id for r in index if r.url_key == "example,b)/x"] == [0, 2, 6]
    assert warc.archive_and_index(pages.limit(0), F.timestamp_seconds("page_id")).count() == 0


def test_payloads_under_one_page_id_are_archived_each_for_itself(spark):
    prepare(spark)
    a, b, c = ("<p>%s</p>" % x * 300 for x in "abc")
    rows = [(1, a), (1, b), (1, c), (2, a), (3, b)]
    pages = spark.createDataFrame([(n, "http://a.example/", html) for n, html in rows], "page_id long, url string, html string")
    index = warc.archive_and_index(pages, F.timestamp_seconds("page_id")).collect()
    digest = {hashlib.sha1(x.encode()).hexdigest(): x for x in (a, b, c)}
    assert sorted((r.page_id, digest[r.payload_digest][3], r.refers_to or 0) for r in index) \
        == [(1, "a", 2), (1, "b", 3), (1, "c", 0), (2, "a", 0), (3, "b", 0)]


@pytest.mark.parametrize("k", [0, 1, 2, 3, 7, 8])
def test_loser_tree_merges_any_number_of_runs(k):
    rng = random.Random(k)
    runs = [sorted((rng.choice("abc"), str(rng.randint(0, 3)), rng.randint(0, 9)) for _ in range(rng.randint(0, 12)))
            for _ in range(k)]
    assert [*warc.LoserTree(runs)] == sorted(x for run in runs for x in run)


RULES = (("allow", "org", "/"), ("block", "shop.example.org", "/es/"), ("block", "com", "/bad/"), ("allow", "com", "/good/"))


def test_longest_host_rule_wins_and_mined_rules_judge_the_rest(spark):
    urls = ["http://WWW.Shop.example.org/es/1", "http://shop.example.org/en/1", "http://myshop.example.org/es/1",
            "https://x.org", None, "nothing", "http://a.net/bad/5", "http://a.net/good/5", "http://a.net/other"]
    urls += [f"http://h{n}.com/{'bad' if n % 2 else 'good'}/{n}" for n in range(40)]
    rows = spark.createDataFrame([*enumerate(urls)], "page_id long, url string")
    got = {r.page_id: r for r in url_filter.judge_urls(rows, RULES).collect()}
    assert [got[n].rule for n in range(4)] == ["shop.example.org/es/", "org/", "org/", None]
    assert (got[0].host, got[0].path, got[0].verdict) == ("www.shop.example.org", "/es/1", "block")
    assert (got[4].host, got[4].path, got[4].verdict) == (got[5].host, got[5].path, got[5].verdict) == ("", "", "allow")
    assert [got[n].verdict for n in (6, 7, 8)] == ["block", "allow", "allow"]
    assert url_filter.judge_urls(rows.limit(0), RULES).count() == 0


def test_all_tokens_of_deep_urls_count(spark):
    deep = "/".join(f"part{chr(97 + k)}" for k in range(24))
    urls = [f"http://h{n}.com/{'good' if n % 2 else 'bad'}/{deep}/{'zgood' if n % 2 else 'zbad'}" for n in range(60)]
    urls += [f"http://a.net/{deep}/zbad", f"http://a.net/{deep}/zgood"]
    rows = spark.createDataFrame([*enumerate(urls)], "page_id long, url string")
    got = {r.page_id: r.verdict for r in url_filter.judge_urls(rows, RULES).collect()}
    assert [got[n] for n in (60, 61)] == ["block", "allow"]


def test_mined_rules_decide_as_all_combinations_would(spark):
    rng = random.Random(4)
    rows = []
    for _ in range(400):
        found = sorted(t for t in "abcdefg" if rng.random() < 0.5)
        rows.append((found, "block" if ("a" in found and "b" in found) != (rng.random() < 0.04) else "allow"))
    index = url_filter.RuleIndex(url_filter.mine_rules(spark.createDataFrame(rows, "tokens array<string>, verdict string"), 0.02))
    every = []
    for needed in (set(c) for k in range(1, 8) for c in itertools.combinations("abcdefg", k)):
        verdicts = [v for found, v in rows if needed <= set(found)]
        every += [(-verdicts.count(v) / len(verdicts), len(needed), -verdicts.count(v), sorted(needed), v)
                  for v in ("allow", "block") if verdicts.count(v) >= max(8, 0.9 * len(verdicts))]
    every.sort()
    for found, _ in rows:
        assert index.verdict(found) == next((r[4] for r in every if set(r[3]) <= set(found)), None)


def test_nearest_neighbours_reach_the_true_ones(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(900, 12)).astype(np.float32)
    x[100:180] = x[100]                                   # copies
    odd = [(2000, None), (2001, [0.0] * 12), (2002, [1.0, None] + [0.0] * 10), (2003, [float("nan")] * 12), (2004, [1.0])]
    rows = spark.createDataFrame([(n, v.tolist()) for n, v in enumerate(x)] + odd, "vec_id long, embedding array<float>")
    found: dict[int, list] = {}
    for r in neighbours.nearest(rows, F.col("vec_id") % 20 == 0, 10).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    scores = x.astype(float) @ x.astype(float).T
    hits = 0
    assert set(found) == set(range(0, 900, 20))
    for q, own in found.items():
        assert [r for r, _, _ in own] == list(range(1, 11)) and all(v != q for _, v, _ in own)
        assert all(s == pytest.approx(scores[q, v], abs=1e-9) for _, v, s in own)
        best = sorted((n for n in range(900) if n != q), key=lambda n: (-round(scores[q, n], 9), n))[:10]
        hits += len({v for _, v, _ in own} & set(best))
    assert hits >= 0.9 * 10 * len(found)
    few = neighbours.nearest(rows.filter("vec_id < 5"), F.col("vec_id") == 0, 10)
    assert {r.vec_id for r in few.collect()} == {1, 2, 3, 4}
    assert neighbours.nearest(rows.limit(0), F.col("vec_id") == 0).count() == 0
