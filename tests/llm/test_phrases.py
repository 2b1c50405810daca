import random
import re
from collections import Counter

import pytest

from tripline.llm import phrases


def brute(rows, min_count, top, subsumed_pct):
    counts = {}
    for lang, text in rows:
        f = counts.setdefault(lang or "und", Counter())
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            f.update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        inside = {}
        for p, a in candidates.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    inside[p[i:i + k]] = max(a, inside.get(p[i:i + k], 0))
        scored = []
        for p, a in candidates.items():
            if 100 * inside.get(p, 0) >= subsumed_pct * a:
                continue
            score, _, left, right = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, rank, p.decode(), -a, left, right, n, -s) for rank, (s, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    """Made-up texts of few words, so that phrases repeat."""
    rng = random.Random(5)
    words = ["The", "cat", "É", "é", "sat", "on", "a", "mat", "in", "New", "York", "u v", "x\x1cy"]
    weights = [30, 5, 3, 3, 4, 6, 9, 3, 5, 2, 2, 1, 1]
    texts = []
    for _ in range(300):
        text = ""
        for w in rng.choices(words, weights, k=rng.randrange(60)):
            text += "new york city hall" if w == "York" else w
            text += rng.choice([" ", " ", " ", " ", "\t", " \t ", ", ", ".", "\r\n"])
        texts.append((rng.choice(["en", "en", "fr", None, "und"]), text))
    return texts + [("en", None), ("en", ""), ("xx", "..."), (None, None), ("de", "na " * 3000), texts[0], texts[0]]


@pytest.mark.parametrize("least, pct", [(1, 100), (8, 100), (8, 70)])
def test_same_as_counting_everything(spark, rows, monkeypatch, least, pct):
    monkeypatch.setattr(phrases, "HOT_PHRASES", 20)
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "lang string, text string, n int, total int").repartition(3)
    found = phrases.collocations(docs, least, 50, pct)
    assert sorted(map(tuple, found.collect())) == brute(rows, least, 50, pct)


def test_small_slices_and_a_full_bitmap_change_nothing(spark, rows, monkeypatch):
    hashed = spark.range(10).selectExpr("xxhash64(id) h")
    monkeypatch.setattr(phrases.Frequent, "holds", lambda self, values: values == values)
    assert phrases.Frequent(hashed).bits.any()
    assert b"".join(phrases._slices([t or "" for _, t in rows])).count(b".") > 100
    found = phrases.collocations(spark.createDataFrame(rows, "lang string, text string"), 8, 50)
    assert sorted(map(tuple, found.collect())) == brute(rows, 8, 50, 100)


def test_slices_cut_only_between_pieces(monkeypatch):
    monkeypatch.setattr(phrases, "SLICE", 10)
    texts = ["ab cd. ef", "a piece that is longer than a slice", "x", "", "y!z"]
    found = list(phrases._slices(texts))
    assert b"".join(found) == b"ab cd. ef.a piece that is longer than a slice.x..y.z"
    assert all(part.endswith(b".") for part in found[:-1])


def test_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).collect() == []
