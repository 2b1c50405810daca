import os
import random
import zlib
from collections import Counter
from functools import cache
from itertools import combinations

import numpy as np
from tokenizers import Tokenizer

from tripline.llm.packing import fullest, pack_documents
from tripline.llm.token_matrices import best_fit, token_matrices
from tripline.llm.tokens import encoder

ROWS = [(1, "One two, three."), (2, None), (3, ""), (4, "many words " * 900), (4, "many words " * 900), (None, "A b c d"), (7, "It's\tß é <|endoftext|>")]


@cache
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def direct_ids(text, end):
    return [*tokenizer().encode(text or "", add_special_tokens=False).ids, end]


def test_ids_equal_those_of_the_whole_text():
    rng, encode = random.Random(3), encoder()
    parts = list("aAbé'sT  \n\t\r\x0b\x1c\x85 ́İΣß12,.!<|>") + ["<|endoftext|>", "<|ENDOFTEXT|>", "'ll", "t. "]
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 14)))
        assert np.frombuffer(encode(text), "<u4").tolist() == direct_ids(text, 0)[:-1], text


def test_fullest_bin_is_the_best_of_all_combinations():
    rng = random.Random(4)
    for _ in range(200):
        items = [rng.randint(1, 30) for _ in range(rng.randint(1, 9))]
        longest = max(items)
        rest = sorted(items)[:-1]
        best = max(longest + sum(c) for n in range(len(rest) + 1) for c in combinations(rest, n) if longest + sum(c) <= 40)
        chosen = fullest(Counter(items), 40)
        assert sum(k * n for k, n in chosen.items()) == best and not chosen - Counter(items)


def test_places_are_gapless_and_pieces_whole(spark):
    rows = pack_documents(spark.createDataFrame(ROWS, "doc_id long, text string"), capacity=64).collect()
    used = {}
    for r in rows:
        used.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in used.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))] and sum(n for _, n in places) <= 64
    assert len(used) == -(-sum(r.length for r in rows) // 64)
    want = Counter()
    for key, text in ROWS:
        ids = np.array(direct_ids(text, 1), "<u4")
        want.update((key, at // 64, at, len(ids[at:at + 64]), zlib.crc32(ids[at:at + 64].tobytes())) for at in range(0, len(ids), 64))
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == want


def test_matrices_hold_every_token(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string")
    pieces = Counter()
    for r in token_matrices(docs, capacity=64, buffer_tokens=500).collect():
        ids, positions = np.frombuffer(r.input_ids, "<u2"), np.frombuffer(r.position_ids, "<u2")
        assert len(ids) == len(positions) == 64
        for key, start, a, b in zip(r.doc_ids, r.doc_starts, r.segment_ends, r.segment_ends[1:]):
            assert positions[a:b].tolist() == list(range(b - a))
            pieces[key, start, tuple(ids[a:b].tolist())] += 1
    want = Counter()
    for key, text in ROWS:
        ids = direct_ids(text, 49407)
        want.update((key, at, tuple(ids[at:at + 64])) for at in range(0, len(ids), 64))
    assert pieces == want
    assert token_matrices(docs.limit(0)).count() == pack_documents(docs.limit(0)).count() == 0


def test_best_fit_takes_the_tightest_bin():
    assert best_fit([5, 7, 3, 2, 3], 10) == [[1, 2], [0, 4, 3]]
