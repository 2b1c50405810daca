import random
from collections import Counter

import numpy as np
import pytest

from tripline.llm.repeated_text import drop_repeated_text, repeated_starts, suffix_ranks


def slow(texts, length):
    seen = Counter(t[k:k + length] for t in texts for k in range(len(t) - length + 1))
    for t in texts:
        gone = bytearray(len(t))
        for k in range(len(t) - length + 1):
            if seen[t[k:k + length]] > 1:
                gone[k:k + length] = b"\1" * length
        spans = sum(1 for k in range(len(t)) if gone[k] and not (k and gone[k - 1]))
        yield len(t), sum(gone), spans, bytes(b for b, g in zip(t, gone) if not g)


@pytest.mark.parametrize("group_rows", [10_000, 4])
def test_equals_comparing_all_strings(spark, group_rows):
    rng = random.Random(5)
    text = lambda n: "".join(rng.choice("abcdeé ") for _ in range(n))
    shared, texts = [text(600) for _ in range(3)], [None, "", None, "x" * 900, "ab c" * 200, "ab c" * 150]
    for _ in range(60):
        part, at = rng.choice(shared), rng.randint(0, 200)
        texts.append(text(rng.randint(0, 300)) + part[at:at + rng.randint(300, 420)] + text(rng.randint(0, 300)))
    texts += [texts[10], texts[11][:450] + "#" + texts[11][450:]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in drop_repeated_text(docs, group_rows=group_rows).collect()}
    assert got == dict(enumerate(slow([(t or "").encode() for t in texts], 400)))


def test_repeated_rows_and_null_ids(spark):
    rows = [(1, "q" + "w e r t y" * 60), (1, "q" + "w e r t y" * 60), (None, "short")]
    got = drop_repeated_text(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in got) == [(0, 0), (1, 541), (1, 541)]
    assert drop_repeated_text(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_suffixes_are_ranked_as_by_sorting_them():
    rng = random.Random(3)
    for size in [*range(12), 50, 51, 52, 400]:
        for symbols in (1, 2, 5, 256):
            data = bytes(rng.randrange(symbols) for _ in range(size))
            order = sorted(range(size), key=lambda k: data[k:])
            assert np.argsort(suffix_ranks(np.frombuffer(data, np.uint8))).tolist() == order


def test_strings_across_two_texts_do_not_count():
    texts = [b"abcdefgh", b"ijklmnop", b"efghijkl", b"xabcdefghi", b"short"]
    assert [again.tolist() for again in repeated_starts(texts, 8)] == [[True], [False], [False], [False, True, False], []]
