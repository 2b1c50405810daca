import numpy as np
import pytest

from tripline.llm.components import components
from tripline.llm.near_duplicates import drop_near_duplicates, near_duplicates, near_links


def reachable(links, nodes):
    """Smallest node reachable from each one, by repeated relabelling."""
    label, changed = {n: n for n in nodes}, True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_components_of_chains_and_stars(spark):
    rng = np.random.default_rng(1)
    links = [(int(a), int(b)) for a, b in rng.integers(0, 300, (170, 2))] + [(k, k + 1) for k in range(1000, 1040)] + [(7, 7), (3, None)]
    got = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect()))
    real = [(a, b) for a, b in links if b is not None and a != b]
    assert got == reachable(real, {n for pair in real for n in pair})


@pytest.mark.parametrize("group_rows", [50_000, 3])
def test_links_connect_what_all_pairs_connect(spark, group_rows):
    rng = np.random.default_rng(2)
    prints = [int(v) for v in rng.integers(0, 2**63, 20)]
    for _ in range(120):  # copies of copies with a few other bits
        prints.append(prints[rng.integers(len(prints))] ^ sum({1 << int(b) for b in rng.integers(0, 63, rng.integers(1, 7))}))
    prints = sorted(set(prints))
    found = near_links(spark.createDataFrame(list(enumerate(prints)), "id long, print long"), group_rows=group_rows).collect()
    pairs = [(a, b) for a in range(len(prints)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 4]
    assert reachable(map(tuple, found), range(len(prints))) == reachable(pairs, range(len(prints)))
    assert {(max(r), min(r)) for r in found} <= set(pairs)


def test_odd_rows(spark):
    rows = [(5, "One two three four five", "x"), (3, "one  TWO three four\nfive", "y"), (9, None, None), (8, "", "z"),
            (None, "", "z"), (4, "a", "q"), (4, "a", "q"), (6, "word " * 30_000, "long")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, print string")
    classes = near_duplicates(docs)
    got = {(r.doc_id, r.component_id) for r in classes.collect()}
    assert got == {(5, 3), (3, 3), (9, 8), (8, 8), (None, None), (4, 4), (6, 6)} and classes.count() == 8
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.text or "").lower().split()[:2] for r in kept.collect()) == [[], ["a"], ["one", "two"], ["word", "word"]]
    assert near_duplicates(docs.limit(0)).count() == 0
