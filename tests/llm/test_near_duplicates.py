"""SimHash groups, vector groups and components against brute force on small made-up rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from quire.llm.components import connected_components
from quire.llm.embeddings import bucket_codes, near_duplicate_vectors
from quire.llm.simhash import (BITS, BUCKET_PROBES, choose_thresholds, fingerprint_groups, group_bits, keep_one_per_group, links,
                               simhash_groups, text_fingerprint)

DOCS = "doc_id bigint, text string, root string"


def _roots(nodes, edges):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in edges:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def _signed(x):
    return x - (1 << 64) if x >> 63 else x


def test_components_of_chains_and_hubs(spark):
    rng = random.Random(1)
    edges = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 400)] + [(rng.randrange(500, 900), rng.randrange(500, 900)) for _ in range(300)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges + [(7, 7), (None, 3)], "a bigint, b bigint")).collect()}
    want = _roots({n for e in edges for n in e}, edges)
    assert got == {n: want[n] for e in edges if e[0] != e[1] for n in e}


def test_fingerprint_by_definition():
    text = "One two  two\tThree two two three"
    words = text.lower().split()
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)]
    votes = [sum(xxh64_intdigest(s, 42) >> b & 1 for s in shingles) for b in range(64)]
    assert text_fingerprint(text.encode(), 3) == _signed(sum((v * 2 > len(shingles)) << b for b, v in enumerate(votes)))
    assert text_fingerprint(b" \n", 3) == 0
    assert text_fingerprint(b"Two words", 3) == _signed(xxh64_intdigest("two words", 42))


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_links_miss_nothing_even_in_crowded_buckets(spark, distance):
    rng = random.Random(distance)
    values = {rng.getrandbits(64) for _ in range(300)}
    centre = rng.getrandbits(64)
    while len(values) < 500 + BUCKET_PROBES:
        values.add((centre if rng.random() < 0.7 else rng.choice(sorted(values)[:20])) ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(1, 4))))
    values = sorted(map(_signed, values))
    edges = [(a, b) for i, a in enumerate(values) for b in values[i + 1:] if (a ^ b).bit_count() <= distance and (a ^ b) >= 0
             or ((a ^ b) & (1 << 64) - 1).bit_count() <= distance]
    df = spark.createDataFrame([(v,) for v in values], "fp bigint")
    for r in links(df, distance).collect():
        assert _roots(values, edges)[r.a] == _roots(values, edges)[r.b]
        break
    want = _roots(values, edges)
    got = {r.fp: r.root for r in fingerprint_groups(df, distance).collect()}
    assert {v: got.get(v, v) for v in values} == want


def test_thresholds_cover_the_distance():
    agree = np.full((BITS, BITS), 0.25) + 0.25 * np.eye(BITS)
    for distance in (0, 2, 5):
        groups = group_bits(agree, distance + 1)
        assert sorted(b for g in groups for b in g) == list(range(BITS))
        assert sum(t + 1 for t in choose_thresholds(10**6, agree, groups, distance)) == distance + 1


def test_simhash_groups_of_odd_rows(spark):
    rows = [(3, "a b c d", "x"), (1, "A b  c d", "y"), (1, "A b  c d", "y"), (None, "a b c d", None), (9, None, None), (8, "", None), (5, "quite another text", "z")]
    docs = spark.createDataFrame(rows, DOCS)
    got = sorted((r.doc_id or -1, r.component_id) for r in simhash_groups(docs).collect())
    assert got == [(-1, 1), (1, 1), (1, 1), (3, 1), (5, 5), (8, 8), (9, 8)]
    kept = keep_one_per_group(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 5, 8]
    assert simhash_groups(docs.limit(0)).count() == keep_one_per_group(docs.limit(0)).count() == 0


def test_vectors_match_brute_force(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(150, 16))
    near = base[rng.integers(0, 20, 250)] + rng.normal(size=(250, 16)) * 0.22
    vectors = np.vstack([base, near, near[:40], near[:10] * 3]).tolist()
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0]]
    rows = [(i, v, "label") for i, v in enumerate(vectors + odd)]
    got = {r.vec_id: r for r in near_duplicate_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, id string"), 0.95).collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    roots = _roots(range(len(rows)), list(zip(*map(np.ndarray.tolist, np.nonzero(linked)))))
    assert [got[i].n_links for i in range(len(vectors))] == linked.sum(axis=1).tolist()
    assert {i: got[i].component_id for i in got} == roots and all(got[i].kept == (roots[i] == i) for i in got)


def test_bucket_codes_do_not_depend_on_the_batch():
    unit = np.random.default_rng(3).normal(size=(500, 700))
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    codes = bucket_codes(unit, 5, 30)
    assert (np.vstack([bucket_codes(unit[i:i + 1], 5, 30) for i in range(500)]) == codes).all()
    assert (bucket_codes(unit[7:90], 5, 30, 12) == codes[7:90, :12]).all()


def test_vectors_of_other_lengths_and_sizes(spark):
    rows = [(1, [1e300, 1e300]), (2, [1e-300, 1e-300]), (3, [1.0, 1.0, 0.0]), (4, [1.0, 1.0, 0.01]), (5, None), (5, None)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    got = sorted((r.vec_id, r.n_links, r.component_id) for r in near_duplicate_vectors(vectors).collect())
    assert got == [(1, 1, 1), (2, 1, 1), (3, 1, 3), (4, 1, 3), (5, 0, 5), (5, 0, 5)]
    assert near_duplicate_vectors(vectors.limit(0)).count() == 0
