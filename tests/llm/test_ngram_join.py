import random
import re

import numpy as np
import pytest

from tillhouse.llm import block_pairs, link_counts, queries as Q
from tillhouse.llm.block_pairs import least_difference, parities, partitions_for
from tillhouse.llm.components import components
from tillhouse.llm.ngram_join import linked_groups


def brute_force(rows):
    """Set size, number of other similar sets and component of each row, from all pairs."""
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))
    links = [set() for _ in rows]
    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                if a != b:
                    links[i].add(frozenset(b))
                    links[j].add(frozenset(a))
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {}
    for g, (i, _) in zip(group, rows):
        least[g] = min(i, least.get(g, i))
    return sorted((i, len(s), least[g], len(x)) for s, g, x, (i, _) in zip(sets, group, links, rows))


def corpus(seed, n):
    """Made-up texts: near copies by edits of every strength, chains of them, and a shared passage."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choices("abcdefgh", k=3))
    passage = [word() for _ in range(40)]
    texts = [None, "", " \n", "one", "One", "one two", "a b c d", "a b c d e", "A B C D E", "a\x0bb c d e f"]
    while len(texts) < n:
        base = [word() for _ in range(draw.choice([6, 9, 20, 60, 150, 400]))]
        if draw.random() < 0.4:
            base[3:3] = passage
        for _ in range(draw.choice([1, 1, 4, 8])):
            texts.append(" ".join(base))
            for _ in range(draw.choice([0, 1, 1, 2, 5, 10])):
                base[draw.randrange(len(base))] = word()
    draw.shuffle(texts)
    return [(i * 3 - 50, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("seed", [1, 2])
def test_groups_equal_all_pairs(spark, seed):
    rows = corpus(seed, 700)
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, key string").repartition(4)
    got = linked_groups(docs)
    assert sorted((r.doc_id, r.n_features, r.component, r.links) for r in got.collect()) == brute_force(rows)


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    """Made-up copies of one text with few edits each: some are similar to no centre, but to each other."""
    monkeypatch.setattr(block_pairs, "BLOCK", 7)
    monkeypatch.setattr(link_counts, "SMALL", 30)
    draw = random.Random(3)
    base = [f"w{i}" for i in range(60)]
    rows = []
    for i in range(200):
        words = base.copy()
        for _ in range(draw.choice([1, 2, 3])):
            words[draw.randrange(60)] = draw.choice("xyz")
        rows.append((i, " ".join(words)))
    got = linked_groups(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    assert sorted((r.doc_id, r.n_features, r.component, r.links) for r in got.collect()) == brute_force(rows)


def test_links_within_a_group_of_near_copies(spark):
    """Three made-up texts, each similar to both others."""
    base = [f"w{i}" for i in range(100)]
    rows = [(i, " ".join([*base[:50 + i], "other", *base[51 + i:]])) for i in range(3)]
    assert [r.links for r in linked_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()] == [2, 2, 2]


@pytest.mark.parametrize("n, features", [(5, 40), (60, 200), (300, 9000)])
def test_similar_members_equal_all_pairs(n, features):
    """Rare and frequent features, within one block and between two."""
    draw = np.random.default_rng(n)
    centres = [np.unique(draw.integers(0, features, 60)) for _ in range(max(1, n // 20))]
    sets = [set(draw.permutation(centres[i % len(centres)])[draw.integers(0, 12):].tolist()) for i in range(n)]
    values = np.concatenate([sorted(s) for s in sets]).astype(np.uint64)
    doc = np.repeat(np.arange(n), [len(s) for s in sets])
    for side in (np.full(n, -1), np.arange(n) % 2):
        want = [sum(i != j and (side[i] < 0 or side[i] != side[j]) and 4 * len(a & b) >= 3 * len(a | b) for j, b in enumerate(sets))
                for i, a in enumerate(sets)]
        assert link_counts.similar_members(values, doc, side).tolist() == want and any(want)


def test_query_on_documents(spark, sf001):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    assert sorted(tuple(r) for r in Q.similar_documents(spark, sf001).collect()) == brute_force(rows)


def test_empty_and_null_rows(spark):
    assert linked_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    rows = [(None, "a b c d e f"), (4, "a b c d e f"), (4, "a b c d e f"), (None, None)]
    got = linked_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.component) for r in got if r.doc_id) == [(4, 4), (4, 4)] and len(got) == 4


def test_components_of_long_paths(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, 9), (9, 8), (3, 3)] + [(500, i) for i in range(501, 540)]
    random.Random(1).shuffle(links)
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(100, 161)} | {7: 7, 8: 7, 9: 7} | {i: 500 for i in range(500, 540)}


def test_parities_never_exceed_the_difference():
    draw = np.random.default_rng(4)
    for sizes in [(1, 1), (40, 50), (300, 70), (5000, 4000)]:
        pool = draw.integers(0, 1 << 63, 6000, dtype=np.uint64)
        a, b = (np.unique(draw.choice(pool, n)) for n in sizes)
        x, y = (parities(s, np.zeros(len(s), int), partitions_for(np.array([len(s)])))[0] for s in (a, b))
        assert least_difference(x, y) <= len(np.setxor1d(a, b)) and least_difference(x, x) == 0
