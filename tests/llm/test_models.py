"""Classifiers, URL verdicts, page texts, neighbours and the pipeline."""

import os
import random

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from funnelscope.llm import neighbours, quality, toxicity, url_filter, wrappers

DOC = "doc_id long, text string"


def accuracy(scored, labels, label, cut):
    rows = scored.where("held_out").join(labels, "doc_id").collect()
    return np.mean([(r.score >= cut) == (r[label] == 1) for r in rows])


def test_quality_on_held_out_labels(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    assert accuracy(quality.score_quality(docs, labels), labels, "quality", 0.3) >= 0.95


def test_toxicity_on_held_out_labels(table):
    # Made-up insults in new spellings among made-up words.
    rng = random.Random(4)
    plain = ["".join(rng.choices("aeioubdglmnrst", k=rng.randint(2, 7))) for _ in range(400)]
    rows, labels = [], []
    for i in range(900):
        own = rng.choices(plain, k=rng.randint(20, 80))
        if toxic := i % 3 == 0:
            own[5:5] = [f"vilekrump{rng.choice(plain)}" for _ in range(3)]
        rows.append((i, " ".join(own)))
        labels.append((i, int(toxic)))
    marked = table(labels, "doc_id long, toxic int")
    assert accuracy(toxicity.score_toxicity(table(rows, DOC), marked), marked, "toxic", 0.7) >= 0.9


def test_classifiers_without_labels_or_text(table):
    docs = table([(1, None), (2, ""), (3, "w " * 30_000)], DOC)
    for score, label in ((quality.score_quality, "quality"), (toxicity.score_toxicity, "toxic")):
        none = table([], f"doc_id long, {label} int")
        assert [r.score for r in score(docs, none).collect()] == [0.5] * 3
        assert score(docs.limit(0), none).count() == 0


def test_urls(table):
    urls = ["http://WWW.Example.com/en/1", "https://example.com/en/2?x", "http://a.example.com/de/3", "x.net/es/", None,
            "http://a.net/es/#t", "http://b.org/1"]
    rules = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/")]
    pages = table(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: r for r in url_filter.judge_urls(pages, rules).collect()}
    assert [got[i].rule for i in range(7)] == ["www.example.com/en/", "example.com/en/", "com/", None, None, "net/es/", None]
    assert [got[i].verdict for i in (0, 1, 2, 5)] == ["allow", "block", "allow", "block"]
    assert (got[0].host, got[1].path, got[3].host, got[4].path) == ("www.example.com", "/en/2", "", "")
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0


def test_main_texts(table):
    page = ("<html><title>t</title><nav><a>menu</a></nav><div class=\"side-bar ad\">buy</div><div id=body><h1>Head {0}</h1>"
            "<p><b>One &amp; {0}<br>two<p>Three <i>{0}</i>!</p><form>ask</form></div>"
            "<section class='comments'><p>" + "reader " * 40 + "</p></section><script>x('</p>')</script><footer>end</footer>")
    rows = [(i, "http://h.example/", page.format(i)) for i in range(12)]
    rows += [(20, "http://h.example/", None), (21, None, ""), (22, None, "plain <b>text"), (23, "http://h.example/", "<p>other")]
    got = {r.page_id: r for r in wrappers.extract(table(rows, "page_id long, url string, html string")).collect()}
    assert got[3].text == "Head 3\n\nOne & 3 two\n\nThree 3!"
    assert [got[i].text for i in (20, 21, 22, 23)] == ["", "", "plain text", "other"]
    assert wrappers.extract(table([], "page_id long, url string, html string")).count() == 0


def test_text_beside_the_largest_block_is_kept():
    page = "<body><p>Site</p><div class=page><h1>Title {0}</h1><div class=text>" + "<p>word {0}</p>" * 30 + "</div><p>End {0}</p></div></body>"
    pages = [page.format(i) for i in range(4)]
    wrapper = wrappers.infer(pages)
    want = ["Title 2", *["word 2"] * 30, "End 2"]
    assert wrappers.main_text(pages[2], *wrapper).split("\n\n") == want
    assert wrappers.main_text(pages[2], None).split("\n\n") == ["Site", *want]
    late = pages[2].replace("<p>Site</p>", "<p>Site</p><p>Only here</p>")
    assert wrappers.main_text(late, *wrapper).split("\n\n") == ["Site", "Only here", *want]


def test_layout_classes_do_not_hide_the_text():
    page = ("<body class='has-sidebar'><div class='page with-menu'><article class='no-comments share'><p>Text</p>"
            "<div class='left-sidebar'>aside</div></article></div></body>")
    assert wrappers.main_text(page, None) == "Text"


def test_neighbours_reach_recall_and_settle_ties(table):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(3000, 16)) + rng.integers(0, 4, (3000, 1)) * 2
    x[1000:2000] = x[1000]  # many equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(5000, None), (5100, [0.0] * 16), (5200, [float("nan")] * 16), (5300, [None] * 16), (5400, [])]
    vectors = table(rows, "vec_id long, embedding array<double>")
    got = {}
    for r in neighbours.nearest(vectors, F.col("vec_id") % 100 == 0).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    assert set(got) == set(range(0, 3000, 100))
    found = []
    for q, hits in got.items():
        away = np.sqrt(((x - x[q]) ** 2).sum(1))
        away[q] = np.inf
        best = np.lexsort((np.arange(3000), away))[:10]
        found.append(len({v for _, v, _ in hits} & set(best.tolist())) / 10)
        assert [r for r, _, _ in sorted(hits)] == list(range(1, 11))
        assert all(abs(s - away[v]) < 1e-9 for _, v, s in hits)
    assert np.mean(found) >= 0.9
    few = neighbours.nearest(vectors.where("vec_id in (0, 7, 5000)"), F.col("vec_id") == 0).collect()
    assert [(r["rank"], r.vec_id) for r in few] == [(1, 7)]
    assert neighbours.nearest(vectors.where("vec_id >= 5000"), F.lit(True)).count() == 0


def test_small_leaves_give_all_neighbours(table, monkeypatch):
    monkeypatch.setattr(neighbours.KMeansTree, "_calibrated", lambda *_: 1)
    rows = [(i, v.tolist()) for i, v in enumerate(np.random.default_rng(6).normal(size=(1000, 8)))]
    found = neighbours.nearest(table(rows, "vec_id long, embedding array<double>"), F.lit(True))
    assert {r["count"] for r in found.groupBy("query_id").count().collect()} == {10}


def test_pipeline_stages(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small_dir)
        assert kept.columns == docs.columns, name
        docs = spark.createDataFrame(kept.toArrow(), docs.schema)
    assert 0.5 * before < docs.count() < before
    assert docs.where(F.col("text").rlike("@mail[0-9]")).isEmpty()
    assert corpus_pipeline.run(spark, small_dir).count() == docs.count()


def test_odd_markup_loses_no_text():
    for tag in ("div", "font", "section", "b"):
        deep = f"<{tag}>" * 10_000 + "<p>Deep text</p>"
        assert wrappers.main_text(deep, *wrappers.infer([deep, deep + "<p>More</p>"])) == "Deep text"
    quotes = "<body><p class=a'>It's one</p><p title=\"x > y\">two</p><p id=\"open>three</p><p 'b>four</p></body>"
    assert wrappers.main_text(quotes, None).split("\n\n") == ["It's one", "two", "three", "four"]
    page = "<header><h1>Site</h1></header><article><header><h1>Headline</h1></header><p>Text</p><footer>End</footer></article>"
    assert wrappers.main_text(page, None).split("\n\n") == ["Headline", "Text"]
