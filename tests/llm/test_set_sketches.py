"""Set sketches against exact sets and a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np

from comanda.llm import set_sketches


def _set(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def _plain(rows):
    """n_shingles and the least reachable doc_id, by comparing all pairs."""
    sets = {i: _set(t) for i, t in rows}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                old, new = sorted((group[a], group[b]), reverse=True)
                group = {k: new if g == old else g for k, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_groups_equal_brute_force(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdef", k=5)) for _ in range(400)]
    base = rng.choices(words, k=120)
    rows = [(0, None), (1, ""), (2, "one"), (3, "ONE"), (4, "one two"), (5, " \n")]
    for i in range(10, 150):  # copies with up to eight words replaced, many of them close to the limit
        copy = base[:]
        for _ in range(rng.randint(0, 8)):
            copy[rng.randrange(len(copy))] = rng.choice(words)
        rows.append((i, " ".join(copy)))
    rows += [(i, " ".join(base[:60] + rng.choices(words, k=60))) for i in range(200, 240)]  # shared passage
    rows.append((300, " ".join(rng.choices(words, k=20_000))))
    documents = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, kept string")
    got = set_sketches.sketched_duplicates(documents.repartition(4)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == _plain(rows)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_repeated_rows_missing_ids_and_an_empty_table(spark):
    rows = [(2, "a b c d"), (2, "a b c d"), (1, "A b c d"), (None, "a b c d"), (None, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    got = [tuple(r) for r in set_sketches.sketched_duplicates(documents).collect()]
    assert sorted(got, key=repr) == sorted(
        [(1, 2, 1, True), (2, 2, 1, False), (2, 2, 1, False), (None, 2, None, False), (None, 0, None, False)], key=repr)
    assert set_sketches.sketched_duplicates(documents.limit(0)).count() == 0


def test_registers_merge_and_agree_as_often_as_sets_overlap():
    hashes = np.unique(np.random.default_rng(2).integers(0, 2 ** 64, 3_000, dtype=np.uint64))
    a, b = hashes[:2_000], hashes[500:]
    x, y, union = set_sketches.registers_of([a, b, hashes])
    assert (np.maximum(x, y) == union).all()
    assert abs((x == y).mean() - 0.5) < 0.15
    sizes = np.array([2_000.0])
    assert not set_sketches.may_be_similar(x[None], y[None], sizes, sizes)[0]
    assert set_sketches.may_be_similar(x[None], x[None], sizes, sizes)[0]


def test_parity_bits_drop_pairs_below_the_limit_and_never_similar_ones():
    rng = np.random.default_rng(5)
    for size in (20, 150, 600):
        for kept in (0.95, 0.92, 0.6):  # of the shingles: similarities of about 0.9, 0.85 and 0.43
            hashes = np.unique(rng.integers(0, 2 ** 64, 2 * size, dtype=np.uint64))
            rng.shuffle(hashes)
            shared = round(kept * size)
            a, b = hashes[:size], np.r_[hashes[:shared], hashes[size:2 * size - shared]]
            x, y = set_sketches.parity_bits([a, b])
            apart = int(np.bitwise_count((x ^ y).view(np.uint64)).sum())
            assert apart <= 2 * (size - shared)
            if kept == 0.6:
                assert 185 * apart > 15 * 2 * size


def test_edited_copies_that_are_not_similar_do_not_meet(spark):
    rng = random.Random(6)
    base = [f"w{i}" for i in range(150)]
    rows = []
    for i in range(60):  # each pair shares about 70% of its shingles: bands agree, the limit is missed
        copy = base[:]
        for at in rng.sample(range(0, 150, 3), 5):
            copy[at] = f"x{i}-{at}"
        rows.append((i, " ".join(copy)))
    sketches = set_sketches._sketched(spark.createDataFrame(rows, "doc_id long, text string"))
    hubs = sketches.selectExpr("doc_id as hub", "n as hub_n", "brief as hub_brief", "parity as hub_parity")
    pairs = sketches.join(hubs, sketches.doc_id < hubs.hub).where(set_sketches._worth_comparing())
    sets = {i: _set(t) for i, t in rows}
    similar = {(a, b) for a in sets for b in sets
               if a < b and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])}
    met = {(r.doc_id, r.hub) for r in pairs.select("doc_id", "hub").collect()}
    assert similar <= met and len(met) < 60 * 59 // 2 // 10
