"""Whitening and hard negatives against plain NumPy and Python on vectors made up for the tests."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from areapulse.llm import jobs
from areapulse.llm.hard_negatives import Heaps, mine_hard_negatives, strassen
from areapulse.llm.whitening import largest_components, squared_deviations, whiten

SCHEMA = "vec_id long, embedding array<float>, label int, score string, component string, id string"


@pytest.fixture(scope="module")
def odd_vectors(spark):
    """Random vectors with copies, ties, missing parts and columns that are named like the results."""
    draw = np.random.default_rng(3)
    rows = [(i, [float(x) for x in np.float32(v)], int(draw.integers(3))) for i, v in enumerate(draw.normal(size=(260, 6)) * [3, 2, 1, 1, 1, 0.5])]
    rows += [(i, rows[i % 4][1], i % 3) for i in range(260, 330)]
    rows += [(400, None, 1), (401, [1.0, None, 1.0, 1.0, 1.0, 1.0], 1), (402, [math.nan] * 6, 1), (403, [1.0, math.inf] * 3, 1),
             (404, [1.0, 2.0], 1), (405, [], 1), (406, [1e30] * 6, 1), (407, rows[7][1], None), (408, [-0.0] * 6, 0)]
    return spark.createDataFrame([(*r, "x", "y", "z") for r in rows], SCHEMA)


def usable_rows(table):
    """Rows with a whole usable vector, read without the library."""
    rows = [(r["vec_id"], r["label"], r["embedding"]) for r in table.select("vec_id", "label", "embedding").collect()]
    ok = lambda v: v is not None and len(v) == max(map(len, (r[2] or [] for r in rows))) and all(c is not None and abs(c) < 1e4 for c in v)
    return [(i, label, [math.floor(256 * c) for c in v]) for i, label, v in rows if ok(v)]


def check_whitening(found, rows, wanted):
    distinct = np.array(sorted({tuple(v) for _, _, v in rows}), float)
    n, mean = len(distinct), distinct.mean(axis=0)
    sums = distinct.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(distinct.T, bias=True))
    assert len(found) == len(rows) * wanted
    by_row = {(r["vec_id"], r["component"]): r for r in found}
    signs = {}
    for i, _, vector in rows:
        deviation = sum((n * c - int(s)) ** 2 for c, s in zip(vector, sums))
        for k in range(1, wanted + 1):
            row = by_row[i, k]
            want = (np.array(vector) - mean) @ vectors[:, -k] / np.sqrt(values[-k])
            sign = signs.setdefault(k, math.copysign(1, want * row["whitened"]))
            assert abs(sign * row["whitened"] - want) < 1e-9
            assert row["n"] == n and row["deviation"] == deviation
            assert math.isclose(row["explained"], values[-k] / values.sum(), rel_tol=1e-9)
            assert row["identity_error"] < 1e-9


def test_whitening_of_odd_vectors(odd_vectors):
    check_whitening(whiten(odd_vectors, 4).collect(), usable_rows(odd_vectors), 4)


def test_whitening_job(spark, odd_dir):
    rows = usable_rows(spark.read.parquet(f"{odd_dir}/embeddings.parquet"))
    check_whitening(jobs.whiten_embeddings(spark, odd_dir).collect(), rows, 4)


def test_whitening_without_variance(spark, odd_vectors):
    assert whiten(odd_vectors.limit(0)).count() == 0
    same = odd_vectors.where("vec_id < 9").withColumn("embedding", F.array(F.lit(1.5), F.lit(2.0)))
    assert whiten(same).count() == 0
    line = same.withColumn("embedding", F.array("vec_id", F.col("vec_id") * 2).cast("array<double>"))
    assert {r["component"] for r in whiten(line).collect()} == {1}


@pytest.mark.parametrize("deviations", [[9, 5, 5, 5, 2, 1], [3] * 6, [4, 1e-3, 0, 0, 0, 0], [1, 0, 0, 0, 0, 0]])
def test_components_of_equal_and_no_deviation(deviations):
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=(6, 6)))[0]
    x = np.diag(deviations) @ turn
    vectors, values = largest_components(lambda w: (x @ w) @ x, 6, 3)
    wanted = [d for d in deviations[:3] if d]
    assert np.allclose(values, wanted, rtol=1e-9)
    assert np.allclose(vectors @ vectors.T, np.eye(len(wanted)), atol=1e-12)
    assert np.allclose(np.linalg.norm(vectors @ x.T, axis=1), wanted, rtol=1e-9)


def test_many_dimensions_converge_early():
    x = np.random.default_rng(2).normal(size=(400, 200)) * 0.9 ** np.arange(200)
    passes = []
    vectors, values = largest_components(lambda w: passes.append(0) or (x @ w) @ x, 200, 4)
    _, want, right = np.linalg.svd(x)
    assert np.allclose(values, want[:4], rtol=1e-12) and np.allclose(np.abs(np.sum(vectors * right[:4], axis=1)), 1, atol=1e-12)
    assert len(passes) < 100


def test_deviations_too_large_for_a_long():
    x = np.array([[1, 2], [1 << 22, 5]])
    assert squared_deviations(x, 500, np.array([7, 9])) == [493**2 + 991**2, ((500 << 22) - 7) ** 2 + 2491**2]
    assert squared_deviations(x, 10**6, np.array([7, 9])) == [(10**6 - 7) ** 2 + (2 * 10**6 - 9) ** 2, None]


@pytest.mark.parametrize("shape", [(1, 1, 1), (40, 33, 70), (130, 64, 200), (65, 129, 67)])
@pytest.mark.parametrize("largest", [1_000, 1 << 27])
def test_strassen_is_exact(shape, largest):
    draw = np.random.default_rng(sum(shape))
    a, b = (draw.integers(-largest, largest, size) for size in (shape[:2], shape[1:]))
    assert (strassen(a, b) == a @ b).all()


def test_heaps_merge_in_any_order():
    draw = np.random.default_rng(5)
    entries = np.stack([draw.integers(0, 4, 300), draw.integers(0, 20, 300), draw.permutation(300)])
    heaps = []
    for parts in (1, 7):
        heap = Heaps(4, 3)
        for part in np.array_split(entries, parts, axis=1):
            heap.merge(*part)
        heaps.append(list(zip(heap.owners.tolist(), heap.scores.tolist(), heap.ids.tolist())))
    want = [e for owner in range(4) for e in sorted((e for e in zip(*entries.tolist()) if e[0] == owner), key=lambda e: (-e[1], e[2]))[:3]]
    assert heaps == [want, want]


def negatives_by_hand(rows, is_anchor, positives, negatives):
    found = set()
    for a, label, vector in rows:
        if not is_anchor(a):
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, other) for i, other, v in rows if i != a)
        for score, positive, _ in [s for s in scored if s[2] == label][:positives]:
            inside = [s for s in scored if s[2] != label and 50 * -score <= 100 * -s[0] <= 95 * -score][:negatives]
            found |= {(a, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(inside, 1)}
    return found


def test_hard_negatives_of_odd_vectors(odd_vectors):
    rows = [r for r in usable_rows(odd_vectors) if r[1] is not None]
    found = mine_hard_negatives(odd_vectors.repartition(3), F.col("vec_id") % 5 == 0, positives=4, negatives=3).collect()
    want = negatives_by_hand(rows, lambda i: i % 5 == 0, 4, 3)
    assert want and len(found) == len(want) and {tuple(r) for r in found} == want
    assert mine_hard_negatives(odd_vectors.limit(0), F.lit(True)).count() == 0
    assert mine_hard_negatives(odd_vectors, F.lit(False)).count() == 0


def test_anchors_in_several_blocks(odd_vectors, monkeypatch):
    everything = {tuple(r) for r in mine_hard_negatives(odd_vectors, F.lit(True)).collect()}
    monkeypatch.setattr("areapulse.llm.hard_negatives.BLOCK_BYTES", 6_000)
    assert {tuple(r) for r in mine_hard_negatives(odd_vectors, F.lit(True)).collect()} == everything


def test_hard_negatives_job(spark, odd_dir):
    rows = usable_rows(spark.read.parquet(f"{odd_dir}/embeddings.parquet"))
    rows = [(i, (label + 1) % 10 if i % 7 == 0 else label, v) for i, label, v in rows if label is not None]
    found = {tuple(r) for r in jobs.mine_embedding_negatives(spark, odd_dir).collect()}
    assert found == negatives_by_hand(rows, lambda i: i % 50 == 0, 5, 3)
