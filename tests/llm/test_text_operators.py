import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tripline.llm import jobs, language_model
from tripline.llm.benchmark_leaks import benchmark_leaks
from tripline.llm.language_model import score_texts
from tripline.llm.nearest_vectors import top_inner_products
from tripline.llm.site_lines import drop_site_lines
from tripline.llm.text import words
from tripline.llm.url_filter import judge_pages, propagate


def test_site_lines(spark):
    rows = [(k, "a.org", f"Menu\nown line {k}\n\nlast {k}", 1) for k in range(20)] + [(k, "b.org", f"Menu\n{k}", 1) for k in range(20, 23)]
    rows += [(30, None, "Menu\nx", 1), (31, "a.org", None, 1), (32, "a.org", "Menu", 1)] + [(40, "a.org", "copied page", 1)] * 9
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, lines int")
    got = {r.doc_id: r for r in drop_site_lines(docs, max_ratio=0.5, count_col="gone").collect()}
    assert got[3].text == "own line 3\n\nlast 3" and got[3].gone == 1 and got[3].lines == 1
    assert (got[21].text, got[30].text, got[31].text, got[32].text, got[40].text) == ("Menu\n21", "Menu\nx", None, "", "copied page")
    assert drop_site_lines(docs.limit(0)).count() == 0


def test_lines_of_near_copies_stay(spark):
    page = [f"w{k}" for k in range(800)]
    copies = [[*page[:at], "other", *page[at + 1:]] for at in range(0, 800, 20)]
    texts = ["\n".join(["Menu", *(" ".join(copy[k:k + 100]) for k in range(0, 800, 100))]) for copy in copies]
    texts += [f"Menu\nown line {k}\nlast {k}" for k in range(40)]
    docs = spark.createDataFrame([(k, "a.org", text) for k, text in enumerate(texts)], "doc_id long, source string, text string")
    got = {r.doc_id: r.text for r in drop_site_lines(docs).collect()}
    assert got == {k: text.removeprefix("Menu\n") for k, text in enumerate(texts)}


def test_benchmark_leaks(spark):
    item = [f"w{k}" for k in range(40)]
    near = [*item[:20], "other", *item[21:]]
    far = [w if k % 4 else "no" for k, w in enumerate(item)]
    filler = [f"f{k}" for k in range(300)]
    texts = [filler + item + filler, filler + near, far + filler, [], ["W0", "w1"], item[:12] + filler]
    rows = [(k, " ".join(t)) for k, t in enumerate(texts)] + [(9, None), (None, " ".join(item))]
    items = [(1, " ".join(item).upper()), (2, None), (3, ""), (4, "w0 w1")]
    got = benchmark_leaks(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"),
                          min_similarity=0.75).collect()
    found = {(r.doc_id, r.item_id): (round(r.similarity, 3), r.first_word) for r in got}
    assert found[0, 1] == (1.0, 300) and found[1, 1] == (round(31 / 41, 3), 300) and found[None, 1] == (1.0, 0)
    assert {k for k, i in found if i == 1} == {0, 1, None} and found[4, 4] == (1.0, 0)


def test_benchmark_item_without_its_last_word(spark):
    item = [f"w{k}" for k in range(15)]
    docs = spark.createDataFrame([(1, " ".join(item[:-1])), (2, " ".join(item[:12]))], "doc_id long, text string")
    got = benchmark_leaks(docs, spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")).collect()
    assert [(r.doc_id, r.item_id, r.similarity, r.first_word) for r in got] == [(1, 1, 10 / 11, 0)]


def test_benchmark_item_with_a_distant_fingerprint(spark):
    item = [f"{w}22539" for w in "abcdefghijklm"]  # SimHash tells these two texts apart by 21 of 64 bits
    docs = spark.createDataFrame([(1, " ".join([*item[:-1], "other"]))], "doc_id long, text string")
    got = benchmark_leaks(docs, spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")).collect()
    assert [(r.doc_id, r.item_id, r.similarity) for r in got] == [(1, 1, 0.8)]


def test_language_model_counts_and_normalisation(spark):
    texts = ["The cat sat", "the dog sat down", "", None, "the cat ran"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    training = docs.where("doc_id < 4")
    counts = Counter(w for t in texts[:4] for w in [*words(t), b""])
    total, types = sum(counts.values()), len(counts)
    for r in score_texts(docs, training).collect():
        tokens = [*words(texts[r.doc_id]), b""]
        want = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (types + 1))) for w in tokens)
        assert math.isclose(r.base_score, want, rel_tol=1e-9) and r.n_tokens == len(tokens) and r.n_known == sum(w in counts for w in tokens)
        assert r.train_tokens == total and r.score < 0
    assert score_texts(docs, training.limit(0)).where("n_known = 0").count() == 5


def test_language_model_is_normalised_in_any_blocks(monkeypatch):
    pairs = np.random.default_rng(0).integers(0, 900, (12, 12)).astype(np.float32)
    pairs += pairs.T  # each symbol precedes as many tokens as it has itself
    for size in (12 * 12, 12 * 5):
        monkeypatch.setattr(language_model, "BLOCK_PAIRS", size)
        blocks = language_model.block_count(12)
        model = language_model.train(lambda k: pairs[k::blocks], pairs.sum(0))
        likely = np.array([[math.exp(model.logs(np.array([u]), np.array([w]))) for w in range(12)] for u in range(12)])
        assert np.allclose(likely.sum(1), 1, atol=1e-4) and np.abs(likely - pairs / pairs.sum(1, keepdims=True)).max() < 0.05


def test_pair_counts_are_fetched_once_for_all_of_the_training(spark, monkeypatch):
    docs = spark.createDataFrame([(" ".join(f"w{k}" for k in range(10, 80)),), ("w10 w11",)], "text string")
    known = language_model.vocabulary(language_model.word_counts(docs, "text"), 254)
    size = len(known.totals)
    assert size > 64
    monkeypatch.setattr(language_model, "BLOCK_PAIRS", size)  # a block for each symbol

    def look_twice(pairs, totals):
        first = np.concatenate([pairs(k) for k in range(size)])
        spark.sparkContext.setJobGroup("second look", "")
        second = np.concatenate([pairs(k) for k in range(size)])
        return first, second, spark.sparkContext.statusTracker().getJobIdsForGroup("second look")

    monkeypatch.setattr(language_model, "train", look_twice)
    first, second, jobs = language_model.trained(docs, "text", known)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert not jobs
    assert first.sum() == known.tokens == 74 and first.max() == 2 and (first == second).all()


def test_more_words_have_a_symbol_in_a_larger_corpus(spark):
    def symbols(types):
        counts = spark.createDataFrame([(b"w%d" % k, 10) for k in range(types)], "word binary, n long")
        return len(set(language_model.vocabulary(counts, 5).symbols))

    assert 8 * 10 < symbols(100) < symbols(800) < symbols(6400)


def test_language_model_beats_single_tokens_on_held_out_texts(spark, small):
    held = jobs.text_probabilities(spark, small).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert held[0] > held[1]


def test_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(6)
    vectors = [rng.normal(0, 0.3, 6).round(1).tolist() for _ in range(700)]
    rows = [*enumerate(vectors), *enumerate(vectors[:30]), (900, None), (901, [0.1, None, 1.0]), (902, [float("nan")] * 6), (903, [0.5]), (None, vectors[0])]
    got = {}
    for r in top_inner_products(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 7 == 0).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    whole = np.array([*vectors, [0.5] + [0] * 5], np.float32).astype(float)
    whole, ids = np.floor(whole * 256), [*range(700), 903]
    for at, key in enumerate(ids):
        if key % 7 == 0:
            best = sorted(((-int(s), i) for s, i in zip(whole @ whole[at], ids) if i != key))[:5]
            assert got.pop(key) == {k: (i, -s) for k, (s, i) in enumerate(best, 1)}
    assert not got
    assert top_inner_products(spark.createDataFrame(rows[:0], "vec_id long, embedding array<float>"), F.lit(True)).count() == 0


def test_quality_on_held_out_texts(spark, small):
    labels = spark.read.parquet(f"{small}/labels.parquet").select("doc_id", "quality")
    rows = jobs.text_quality(spark, small).where("held_out").join(labels, "doc_id").collect()
    assert sum(r.predicted == r.quality for r in rows) >= 0.85 * len(rows)


def test_url_rules_and_links(spark):
    link = '<a HREF="http://{}/x">'.format
    pages = [(1, "https://Example.com/en/1?x", link("far.org")), (2, "http://www.example.com/en/", link("good.org")), (3, "http://a.net/es/q#x", ""),
             (4, "http://badexample.com", ""), (5, None, None), (6, "no scheme", ""), (7, "http://good.org/a", ""), (8, "http://spam.org/", link("a.net"))]
    rules = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/")]
    got = {r.page_id: tuple(r)[1:5] for r in judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect()}
    assert got == {1: ("example.com", "/en/1", "example.com/en/", "block"), 2: ("www.example.com", "/en/", "www.example.com/en/", "allow"),
                   3: ("a.net", "/es/q", "net/es/", "block"), 4: ("badexample.com", "", None, "allow"), 5: ("", "", None, "allow"),
                   6: ("", "", None, "allow"), 7: ("good.org", "/a", None, "allow"), 8: ("spam.org", "/", None, "block")}


def test_rank_passes_along_links(spark):
    links = spark.createDataFrame([("k", "a", "b", 3), ("k", "a", "c", 1)], "kind string, source string, target string, links long")
    got = {r.host: r.score for r in propagate(links, spark.createDataFrame([("k", "a", 1.0)], "kind string, host string, score double")).collect()}
    assert got == pytest.approx({"a": 0.15, "b": 0.15 * 0.85 * 0.75, "c": 0.15 * 0.85 * 0.25})


def test_distrust_reaches_the_start_of_a_long_chain(spark):
    pages = [(k, f"http://h{k}.org/", f'<a href="http://h{k + 1}.org/">next</a>') for k in range(30)] + [(30, "http://h30.org/", "")] * 2
    judged = judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), [("block", "h30.org/")])
    assert [r.verdict for r in judged.collect()] == ["block"] * 32
    assert judge_pages(judged.limit(0).selectExpr("page_id", "host url", "path html"), [("block", "h30.org/")]).count() == 0


def test_pipeline_stages_keep_the_columns(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    odd = docs.limit(3).selectExpr("cast(null as long) doc_id", "cast(null as string) text", "lang", "cast(null as string) source", "n_chars")
    for table in (docs.union(odd), docs.limit(0)):
        kept = table
        for _, stage in corpus_pipeline.STAGES[:-1]:
            kept = stage(spark, kept, small)
            assert kept.columns == docs.columns
        assert corpus_pipeline.STAGES[-1][1](spark, kept, small).count() >= kept.count()


def test_pipeline_stages_judge_rows_without_regard_to_ids(spark, small):
    item = next(r.text for r in spark.read.parquet(f"{small}/benchmark.parquet").collect() if r.text and len(r.text.split()) > 20)
    one, two = (" ".join(f"{w}{k}" for k in range(60)) for w in ("left", "right"))
    rows = [(1, one), (1, two), (None, one), (None, item), (2, item), (2, None)]
    docs = spark.createDataFrame([(key, text, "en", None, 1) for key, text in rows], "doc_id long, text string, lang string, source string, row long")
    assert sorted(r.text or "" for r in corpus_pipeline.distinct_texts(spark, docs, small).collect()) == sorted(["", one, two, item])
    assert [tuple(r)[:2] for r in corpus_pipeline.unseen_texts(spark, docs, small).collect()] == [(1, one), (1, two), (None, one), (2, None)]
