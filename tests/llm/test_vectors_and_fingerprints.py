"""Fingerprint groups, whitening and hard negatives against brute force, on small rows made up for the tests."""

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from wardstat.llm import fingerprints, hard_negatives, jobs, whitening
from wardstat.llm.vectors import whole_vectors


def linked(nodes, near):
    """The smallest node reachable from each."""
    root = {n: n for n in nodes}
    for a in sorted(nodes):
        for b in nodes:
            if near(a, b):
                low, high = sorted((root[a], root[b]))
                root = {k: low if v == high else v for k, v in root.items()}
    return root


def differing(a, b):
    return ((a ^ b) % (1 << 64)).bit_count()


def slow_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("radius", range(5))
def test_links_connect_all_near_fingerprints(spark, radius):
    rng = random.Random(radius)
    prints = {rng.getrandbits(64) - (1 << 63) for _ in range(40)}
    for start in sorted(prints)[:20]:
        for _ in range(4):
            for bit in rng.sample(range(63), rng.choice([1, 2, 3, 3, 4, 5])):
                start ^= 1 << bit
            prints.add(start)
    df = spark.createDataFrame([(p,) for p in prints], "print long")
    links = {(r.a, r.b) for r in fingerprints.fingerprint_links(df, radius).collect()}
    assert all(differing(a, b) <= radius for a, b in links)
    assert linked(prints, lambda a, b: (a, b) in links) == linked(prints, lambda a, b: differing(a, b) <= radius)


def test_documents_group_by_fingerprint(spark, tmp_path):
    rng = random.Random(5)
    text = [f"W{rng.randrange(900)}" for _ in range(400)]
    texts = [" ".join(text), " ".join(text).lower(), "\t".join(text[:-1]), None, "", " \n", "one two", "ONE  two",
             " ".join(f"v{rng.randrange(900)}" for _ in range(70_000))]
    texts += [" ".join(text[:k] + ["new"] + text[k + 1:]) for k in range(0, 400, 40)]
    rows = [(i + 3, t, "x", i) for i, t in enumerate(texts)]
    # the last two columns have names that the operator uses itself
    df = spark.createDataFrame(rows, "doc_id long, text string, print string, component_id int")
    want = {i: slow_simhash(t) for i, t, *_ in rows}
    groups = linked(want, lambda a, b: differing(want[a], want[b]) <= 3)
    got = fingerprints.group_by_fingerprint(df).collect()
    assert {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in got} == {i: (want[i], groups[i]) for i in want}
    assert all(len(r.fingerprint) == 16 for r in got)
    assert fingerprints.group_by_fingerprint(df.limit(0)).count() == 0

    repeated = spark.createDataFrame([(4, "a b"), (4, "c d e f"), (None, "a b"), (2, "a b")], "doc_id long, text string")
    got = fingerprints.group_by_fingerprint(repeated).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in got) == [(0, 2), (2, 2), (4, 2), (4, 4)]
    df.write.parquet(f"{tmp_path}/documents.parquet")
    assert jobs.fingerprint_groups(spark, str(tmp_path)).columns == ["doc_id", "fingerprint", "component_id"]


ODD_VECTORS = [(900, None, 1), (901, [float("nan")] * 6, 1), (902, [None] * 6, 1), (903, [1.0], 1), (904, [], 1),
               (905, [float("inf")] * 6, 1)]


def test_whitening_matches_an_eigendecomposition(spark, tmp_path):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(200, 4)) @ np.diag([3, 2, 1, 0.5]) @ rng.normal(size=(4, 4))
    x = np.column_stack((np.round(x * 64) / 64, np.ones(200), np.round(x[:, 0] * 64) / 32))  # two without news
    df = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(x)] + ODD_VECTORS,
                               "vec_id long, embedding array<double>, label int")
    df.write.parquet(f"{tmp_path}/embeddings.parquet")
    got = jobs.whitened_vectors(spark, str(tmp_path)).toPandas().sort_values(["vec_id", "component"])
    whole = np.floor(x * 64).astype(int) + 1_000_000
    centred = whole - whole.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / 200)
    values, directions = values[::-1][:4], directions[:, ::-1][:, :4]
    want, found = centred @ directions / np.sqrt(values), got.whitened.to_numpy().reshape(200, 4)
    assert np.allclose(found * np.sign((found * want).sum(axis=0)), want, atol=1e-8)
    assert np.allclose(got.explained[:4], values / values.sum()) and got.identity_error.max() < 1e-9
    deviations = ((200 * whole - whole.sum(axis=0)) ** 2).sum(axis=1)
    assert got.deviation.tolist() == np.repeat(deviations, 4).tolist() and set(got.n) == {200}


def test_deviations_are_exact_beyond_64_bits():
    rows, n, sums = np.array([[1 << 40, -5], [3, 7]]), 1000, np.array([1 << 41, 9])
    want = [sum((n * int(x) - int(s)) ** 2 for x, s in zip(row, sums)) for row in rows]
    assert want[0] > 1 << 64 and whitening._squared_deviations(rows, n, sums) == want


def test_whitening_without_variance_has_no_components(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    for rows in (df, df.limit(0)):
        assert whitening.whiten(whole_vectors(rows)).count() == 0


def slow_hard_negatives(x, labels, step):
    v, out = np.floor(x * 256), []
    for a in range(0, len(x), step):
        scores = (v @ v[a]).astype(int)
        order = [i for i in sorted(range(len(x)), key=lambda i: (-scores[i], i)) if i != a]
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            fits = [i for i in order if labels[i] != labels[a]
                    and 80 * scores[p] <= 100 * scores[i] <= 100 * scores[p]][:5]
            out += [(a, p, rank, i, scores[p], scores[i]) for rank, i in enumerate(fits, 1)]
    return out


def test_hard_negatives_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 30)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 7)
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(6, 6))  # rows in clusters, so that subtrees are left out; coarse values make ties
    x = np.round(centres[rng.integers(0, 6, 500)] + rng.normal(size=(500, 6)) / 8, 1)
    x[400:430] = x[400]
    labels = rng.integers(0, 4, 500)
    rows = [(i, v.tolist(), int(k)) for i, (v, k) in enumerate(zip(x, labels))]
    df = spark.createDataFrame(rows + ODD_VECTORS + [(906, [1.0] * 6, None), (None, [1.0] * 6, 1)],
                               "vec_id long, embedding array<double>, label int")
    want = slow_hard_negatives(x, labels, 25)
    vectors = whole_vectors(df, scale=256, label_column="label")
    got = hard_negatives.mine_hard_negatives(vectors, vectors.where("id % 25 = 0")).collect()
    assert sorted(map(tuple, got)) == sorted(want)
    assert hard_negatives.mine_hard_negatives(vectors.limit(0), vectors.limit(0)).count() == 0


def test_hard_negatives_are_whole_over_many_partitions(spark):
    rng = np.random.default_rng(8)
    x, labels = rng.normal(size=(300, 4)), rng.integers(0, 3, 300)
    df = spark.createDataFrame([(i, v.tolist(), int(k)) for i, (v, k) in enumerate(zip(x, labels))],
                               "vec_id long, embedding array<double>, label int")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # else so few rows are joined in one partition
    try:
        vectors = whole_vectors(df, scale=256, label_column="label")
        got = hard_negatives.mine_hard_negatives(vectors, vectors.where("id % 30 = 0")).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert sorted(map(tuple, got)) == sorted(slow_hard_negatives(x, labels, 30))


def test_subtrees_outside_the_annulus_are_left_out():
    rng = np.random.default_rng(7)
    rows = np.repeat(rng.normal(size=(20, 5)) * 50, 30, axis=0) + rng.normal(size=(600, 5))
    tree = hard_negatives.HyperplaneTree(float(np.linalg.norm(rows, axis=1).max()))
    lifted = tree.lift(rows)
    tree.split(lifted)
    for node, points in tree.points.items():
        tree.least[node], tree.most[node] = np.full((len(points),) * 2, np.inf), np.full((len(points),) * 2, -np.inf)
    for node, distances, child in tree.descend(lifted):
        for d, c in zip(distances, child):
            tree.least[node][:, c] = np.minimum(tree.least[node][:, c], d)
            tree.most[node][:, c] = np.maximum(tree.most[node][:, c], d)
    leaves, inner, outer = tree.leaves, np.zeros(600), np.full(600, 5.0)
    reached = {(leaf, a) for leaf, who in tree.reached(lifted, inner, outer) for a in who}
    near = hard_negatives._distances(lifted, lifted) <= 5
    assert {(leaves[b], a) for a, b in zip(*np.nonzero(near))} <= reached
    assert len(reached) < 600 * len(set(leaves)) / 4
