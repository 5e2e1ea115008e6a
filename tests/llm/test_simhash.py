"""SimHash fingerprints and their links against brute force."""

import random

import numpy as np
import pytest
import xxhash

from kestrel.llm import simhash_join


def _plain_simhash(text):
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    k = min(3, len(found))
    hashes = [xxhash.xxh64_intdigest(b" ".join(found[i:i + k]), 42) for i in range(len(found) - k + 1)]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(prints, radius):
    """Smallest position reachable from each fingerprint, by comparing all pairs."""
    owner = list(range(len(prints)))

    def root(i):
        while owner[i] != i:
            i = owner[i]
        return i

    for i, x in enumerate(prints):
        for j in range(i):
            if (x ^ prints[j]).bit_count() <= radius:
                a, b = sorted((root(i), root(j)))
                owner[b] = a
    return [root(i) for i in range(len(prints))]


def test_documents_are_linked_as_by_brute_force(spark):
    rng = random.Random(3)
    prose = lambda n: " ".join("".join(rng.choices("abcdef", k=4)) for _ in range(n))
    long = prose(400)
    texts = [None, "", " \t\n", "one", "ONE", "one two", "one two three", prose(40_000), "é ü 日 x", "a b c"]
    texts += [long.replace(word, "changed", 1) for word in long.split()[::40]] + [prose(30) for _ in range(30)]
    rows = [(i + 5, t, "x", "y") for i, t in enumerate(texts)] + [(5, None, "x", "y"), (None, long, "x", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string, print string")
    got = simhash_join.simhash_components(spark, docs).collect()
    prints = [_plain_simhash(r[1]) for r in rows]
    groups = _components(prints, 2)
    expected = [(r[0], f"{p:016x}", min(o[0] for o, h in zip(rows, groups) if h == g and o[0] is not None))
                for r, p, g in zip(rows, prints, groups)]
    key = lambda r: (r[0] is None, r[0] or 0)
    assert sorted((tuple(r) for r in got), key=key) == sorted(expected, key=key)
    assert simhash_join.simhash_components(spark, docs.limit(0)).collect() == []


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_links_join_all_fingerprints_within_the_radius(spark, radius):
    rng = np.random.default_rng(radius)
    centers = [0, 2 ** 64 - 1, *rng.integers(0, 2 ** 63, 20, dtype=np.uint64).tolist()]
    prints = {c ^ sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 6), replace=False)) for c in centers for _ in range(8)}
    # One crowded group: hundreds of variants that differ in a few bits of one half.
    prints |= {centers[2] ^ sum(1 << int(b) for b in rng.choice(20, rng.integers(1, 5), replace=False)) for _ in range(600)}
    prints = sorted(prints)
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    links = simhash_join.link_fingerprints(spark, spark.createDataFrame([(p,) for p in signed], "print long"), radius).collect()
    assert all(((r["a"] ^ r["b"]) & (2 ** 64 - 1)).bit_count() <= radius for r in links)
    place = {p: i for i, p in enumerate(signed)}
    owner = list(range(len(prints)))
    for _ in range(len(prints)):
        before = list(owner)
        for r in links:
            a, b = place[r["a"]], place[r["b"]]
            owner[a] = owner[b] = min(owner[a], owner[b])
        if owner == before:
            break
    assert owner == _components(prints, radius)


def test_radii_are_the_cheapest_that_keep_the_guarantee():
    costs = np.random.default_rng(1).uniform(1, 9, (50, 3, 4))
    costs[:, :, 0] = 0.0
    radii, cost = simhash_join.allot_radii(costs, 2)
    options = [(a, b, 3 - a - b) for a in range(4) for b in range(4 - a)]
    for row in range(50):
        assert (radii[row] + 1).sum() == 3
        best = min(sum(costs[row, i, r] for i, r in enumerate(o)) for o in options)
        assert np.isclose(cost[row], best) and np.isclose(sum(costs[row, i, r + 1] for i, r in enumerate(radii[row])), best)


def test_correlated_bits_share_a_part():
    rng = np.random.default_rng(5)
    bits = rng.random((2000, 64)) < 0.5
    for k in range(1, 8):
        bits[:, 9 * k] = bits[:, 0]                     # these nine-step bits always agree
    together = bits.astype(float).T @ bits.astype(float)
    parts = simhash_join.group_bits(together, 2000, 3)
    assert sorted(b for part in parts for b in part) == list(range(64))
    assert any(set(range(0, 64, 9)) - {63} <= set(part) for part in parts)
