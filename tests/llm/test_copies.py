"""Exact and near duplicates against brute force, with repeated ids and odd texts."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np

from formdigest.llm import exact_copies, fuse_filter, near_copies

from .helpers import TEXTS, documents, words


def test_filter_has_no_false_negatives():
    pick = np.random.default_rng(3)
    for size in (0, 1, 2, 17, 5000):
        keys = pick.integers(0, 2**63, size).astype(np.uint64)
        built = fuse_filter.build(np.append(keys, keys))
        assert fuse_filter.contains(keys, *built).all()
        assert fuse_filter.contains(pick.integers(0, 2**63, 20000).astype(np.uint64), *built).mean() < 0.01


def test_exact_copies_match_brute_force(spark):
    texts = [*TEXTS, *TEXTS[:2], "b", "b", " b ", "b"]
    groups = {}
    for i, text in enumerate(texts):
        groups.setdefault("".join(words(text)), []).append((-len(text or ""), i))
    want = {i: (min(g)[1], len(g), i == min(g)[1]) for g in groups.values() for _, i in g}
    got = exact_copies.decide(documents(spark, texts)).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in got} == want
    docs = documents(spark, texts)
    stay = exact_copies.drop_copies(docs)
    assert stay.columns == docs.columns
    assert sorted(r.doc_id for r in stay.collect()) == sorted(i for i, w in want.items() if w[2])
    twice = exact_copies.drop_copies(docs.unionByName(docs)).collect()
    assert sorted(r.doc_id for r in twice) == sorted(i for i, w in want.items() if w[2])
    assert exact_copies.decide(docs.limit(0)).count() == 0


def test_texts_of_one_digest_stay_apart(spark):
    """Made-up digests: four texts, two of them equal, all with the same digest."""
    bodies = ["x", "y", "x", "z"]
    texts = spark.createDataFrame([(bytes(32), i, body) for i, body in enumerate(bodies)], "digest binary, id long, body string")
    groups = [
        spark.createDataFrame(
            [(bytes(32), [i], (-1, False, i, i), 1)],
            "digest binary, batches array<int>, best struct<shortness:int,no_id:boolean,id:long,row:long>, group_size long",
        )
        for i in range(len(bodies))
    ]
    exact_copies.work_dir(spark)
    stored = groups[0]
    for batch in groups[1:]:
        stored = exact_copies.add_batch(stored, batch, texts).checkpoint()
    assert sorted((r.batches, r.best.id, r.group_size) for r in stored.collect()) == [([0, 2], 0, 2), ([1], 1, 1), ([3], 3, 1)]


def _classes(texts):
    counted = [Counter(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) for w in map(words, texts)]
    root = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if (counted[a] & counted[b]).total() >= 0.8 * (counted[a] | counted[b]).total():
            old, new = max(root[a], root[b]), min(root[a], root[b])
            root = [new if r == old else r for r in root]
    return root


def test_near_copies_match_brute_force(spark):
    pick = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = list(TEXTS)
    for _ in range(12):
        base = pick.choices(vocabulary, k=200)
        for copies in range(pick.choice([1, 2, 5, 30])):
            edited = list(base)
            for _ in range(copies % 4):
                edited[pick.randrange(200)] = "edit"
            texts.append(" ".join(edited))
    docs = documents(spark, texts)
    got = {r.doc_id: r.class_id for r in near_copies.classes(docs).collect()}
    assert [got[i] for i in range(len(texts))] == _classes(texts)
    kept = near_copies.keep_one(docs.unionByName(docs))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(_classes(texts)))
    assert near_copies.classes(docs.limit(0)).count() == 0


def test_separately_edited_copies_join_their_original(spark):
    pick = random.Random(9)
    original = [f"w{i}" for i in range(200)]
    texts = []
    for copy in range(1000):
        edited = list(original)
        for place in pick.sample(range(5, 195), 3):
            edited[place] = f"edit{copy}"
        texts.append(" ".join(edited))
    texts.insert(500, " ".join(original))
    assert {r.class_id for r in near_copies.classes(documents(spark, texts)).collect()} == {0}


def test_similar_texts_meet_in_a_crowd_that_shares_a_passage(spark):
    pick = random.Random(10)
    passage = [f"w{i}" for i in range(170)]
    texts = []
    for pair in range(300):
        own = [f"own{pair}_{i}" for i in range(50)]
        texts.append(" ".join(passage + own))
        edited = passage + own
        for place in pick.sample(range(10, 210, 10), 4):
            edited[place] = f"edit{pair}"
        texts.append(" ".join(edited))
    got = {r.doc_id: r.class_id for r in near_copies.classes(documents(spark, texts)).collect()}
    assert [got[i] for i in range(len(texts))] == _classes(texts)
    assert len(set(got.values())) == 300


def test_texts_with_repeated_passages_join_as_brute_force_says(spark):
    pick = random.Random(12)
    texts = []
    for pair in range(150):
        own = [f"own{pair}_{i}" for i in range(250)]
        repeats = pair % 10
        texts.append(" ".join(own + own[:50] * repeats))
        own[pick.randrange(250)] = "edit"
        texts.append(" ".join(own + own[:50] * (repeats + pick.choice([0, 1, 9]))))
    want = _classes(texts)
    got = {r.doc_id: r.class_id for r in near_copies.classes(documents(spark, texts)).collect()}
    joined = [i for i in range(1, len(texts), 2) if want[i] == i - 1]
    assert 50 < len(joined) < 120 and [got[i] for i in range(len(texts))] == want


def test_signature_agreement_estimates_similarity():
    pick = np.random.default_rng(1)
    shared, own = (pick.integers(0, 2**63, n).astype(np.uint64) for n in (600, 200))
    both = near_copies.signatures(np.repeat([0, 1], [700, 700]), np.concatenate([shared, own[:100], shared, own[100:]]), 2)
    assert abs((both[0] == both[1]).mean() - 600 / 800) < 0.15
    assert re.match("uint64", str(both.dtype))
