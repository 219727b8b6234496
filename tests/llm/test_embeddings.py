"""Operators on embeddings against brute force, with odd rows; all vectors are made up."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from natalstat.llm import hard_negatives, near_vectors
from natalstat.llm.eigen import leading
from natalstat.llm.hard_negatives import hard_negatives as mine
from natalstat.llm.near_vectors import near_groups
from natalstat.llm.quantiser import Quantiser
from natalstat.llm.sign_codes import encode, limits, rotation
from natalstat.llm.vectors import is_finite, whole_steps
from natalstat.llm.whitening import whiten

WIDTH = 12
#: Columns that operators also use by these names, and repeated values in them.
SCHEMA = "vec_id long, embedding array<float>, label int, id string, place int, count int"
NAN, INF = float("nan"), float("inf")
ODD = [
    (None, 1), ([], 1), ([0.0] * WIDTH, 1), ([0.0] * WIDTH, 1), ([NAN] * WIDTH, 1), ([INF] + [1.0] * (WIDTH - 1), 1),
    ([None] + [1.0] * (WIDTH - 1), 1), ([1.0, 2.0], 1), ([1.0, 2.0], 1), ([1.0] * WIDTH, None), ([1.0] * WIDTH, None),
]


def table(spark, vectors, labels, odd=True):
    rows = [(v.tolist(), int(x)) for v, x in zip(vectors, labels, strict=True)] + ODD * odd
    return spark.createDataFrame([(i, v, x, "id", 1, 2) for i, (v, x) in enumerate(rows)], SCHEMA)


@pytest.fixture(scope="module")
def vectors():
    """Random vectors, some repeated, others in chains and bundles of near copies."""
    rng = np.random.default_rng(3)
    base = rng.normal(size=(150, WIDTH))
    bundle = base[0] + 0.12 * rng.normal(size=(60, WIDTH))
    chain = base[1] + np.linspace(0, 1, 12)[:, None] * (base[2] - base[1])
    return np.concatenate([base, base[:20], base[5:6].repeat(30, axis=0), bundle, chain, 3 * base[30:40]]).astype(np.float32)


@pytest.fixture(scope="module")
def labels(vectors):
    return np.arange(len(vectors)) % 2 * (np.arange(len(vectors)) < 150)


def brute_groups(vectors, labels, cosine=0.98):
    units = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    link = (units @ units.T >= cosine) & (labels[:, None] == labels)
    np.fill_diagonal(link, False)
    group = np.arange(len(link))
    while True:
        lower = np.minimum(group, np.where(link, group, len(link)).min(axis=1))
        if (lower == group).all():
            return link.sum(axis=1), group
        group = lower


@pytest.mark.parametrize("block", [near_vectors.BLOCK, 16])
def test_near_groups_equal_all_pairs(spark, vectors, labels, monkeypatch, block):
    monkeypatch.setattr(near_vectors, "BLOCK", block)
    monkeypatch.setattr(near_vectors, "REACH", 1.0)
    found = {r["vec_id"]: r for r in near_groups(table(spark, vectors, labels)).collect()}
    links, group = brute_groups(vectors, labels)
    assert links.max() > 30
    assert [found[i]["n_links"] for i in range(len(vectors))] == links.tolist()
    assert [found[i]["component_id"] for i in range(len(vectors))] == group.tolist()
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in found.values())
    odd = [found[i] for i in range(len(vectors), len(found))]
    assert len(odd) == len(ODD) and all(r["n_links"] == 0 and r["kept"] for r in odd)


def test_few_near_vectors_are_lost_with_fewer_lists(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(1_500, 64)) / 8
    vectors = np.concatenate([base, base + 0.02 * rng.normal(size=base.shape)]).astype(np.float32)
    labels = np.zeros(len(vectors), int)
    links = brute_groups(vectors, labels)[0].sum()
    assert links > 2_000
    assert near_groups(table(spark, vectors, labels, odd=False)).agg(F.sum("n_links")).first()[0] >= 0.99 * links


def test_coded_distances_stay_within_the_kept_error(vectors):
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    quantiser = Quantiser.fit(units[:80].astype(float))
    home, code, error = quantiser.encode(units.astype(float))
    true = np.linalg.norm(units[:, None] - units, axis=2)
    assert (np.abs(quantiser.distances(units.astype(float), home, code) - true) <= error + 1e-6).all()


def test_near_groups_of_empty_tables_and_single_rows(spark, vectors):
    assert near_groups(table(spark, vectors[:0], [], odd=False)).collect() == []
    assert [tuple(r) for r in near_groups(table(spark, vectors[:1], [1], odd=False)).collect()] == [(0, 0, 0, True)]
    twice = spark.createDataFrame([(7, [1.0, 0.0], 1), (3, [1.0, 0.0], 1)], "vec_id long, embedding array<float>, label int")
    assert sorted(map(tuple, near_groups(twice).collect())) == [(3, 1, 3, True), (7, 1, 3, False)]


def steps(df, number, origin=0):
    return df.where(is_finite("embedding")).withColumn("steps", whole_steps("embedding", number, origin))


def test_whitening_equals_a_direct_one(spark, vectors):
    df = steps(table(spark, vectors, vectors[:, 0] > 0), 64, 1_000_000)
    found = whiten(df, "vec_id", "steps", 5).toPandas()
    whole = np.floor(64 * vectors.astype(float)).astype(int) + 1_000_000
    whole = np.concatenate([whole, np.full((2, WIDTH), 1_000_064), np.full((2, WIDTH), 1_000_000)])  # odd rows of full length
    n, centred = len(whole), whole - whole.mean(axis=0)
    values, turned = np.linalg.eigh(centred.T @ centred / n)
    wide = found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()[: len(vectors)]
    expected = (centred @ turned[:, :-6:-1] / np.sqrt(values[:-6:-1]))[: len(vectors)]
    assert np.allclose(np.abs(wide), np.abs(expected), atol=1e-8)
    assert np.allclose(wide * np.sign((wide * expected).sum(axis=0)), expected, atol=1e-8)
    each = found[found.component == 1].sort_values("vec_id")
    assert each.deviation.tolist()[: len(vectors)] == ((n * whole - whole.sum(axis=0)) ** 2).sum(axis=1).tolist()[: len(vectors)]
    assert np.allclose(found.groupby("component").explained.first(), values[:-6:-1] / values.sum())
    assert len(found) == 5 * n and set(found.n) == {n} and found.identity_error.max() < 1e-9


def test_whitening_without_variance_and_beyond_64_bits(spark):
    schema = "key string, steps array<long>"
    assert whiten(spark.createDataFrame([], schema), "key", "steps").collect() == []
    assert whiten(spark.createDataFrame([("a", [1, 2]), ("a", [1, 2]), ("b", None)], schema), "key", "steps").collect() == []
    far = spark.createDataFrame([("a", [1 << 40, 5]), ("b", [-(1 << 40), 5]), ("c", [0, 5])], schema)
    found = {r["key"]: r for r in whiten(far, "key", "steps").collect()}
    assert len(found) == 3 and found["a"]["deviation"] is None and found["c"]["deviation"] == 0
    assert abs(abs(found["a"]["whitened"]) - 1.5**0.5) < 1e-9


@pytest.mark.parametrize("matrix", [np.eye(7), np.diag([3.0, 3, 2, 1, 1]), np.zeros((3, 3)), np.ones((6, 6)), np.cov(np.random.default_rng(0).normal(size=(40, 90)))])
def test_eigenvectors(matrix):
    values, vectors = leading(matrix, 32)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:32], atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-12)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)


def brute_negatives(ids, vectors, labels, anchors):
    found = set()
    for a in np.flatnonzero(anchors):
        score = vectors @ vectors[a]
        order = np.lexsort((ids, -score))
        for p in [p for p in order if labels[p] == labels[a] and p != a][:5]:
            fit = [q for q in order if labels[q] != labels[a] and 50 * score[p] <= 100 * score[q] <= 95 * score[p]]
            found |= {(int(ids[a]), int(ids[p]), r, int(ids[q]), int(score[p]), int(score[q])) for r, q in enumerate(fit[:3], 1)}
    return found


@pytest.mark.parametrize("block", [hard_negatives.BLOCK, 9])
def test_hard_negatives_equal_all_pairs(spark, vectors, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    labels = np.arange(len(vectors)) % 3
    df = steps(table(spark, vectors, labels), 4).withColumn("anchor", F.col("vec_id") % 7 == 0)
    found = {tuple(r) for r in mine(df, "vec_id", "label", "steps", "anchor").collect()}
    used = df.where((F.size("steps") == WIDTH) & F.col("label").isNotNull()).toPandas()
    expected = brute_negatives(used.vec_id.to_numpy(), np.array(used.steps.tolist()), used.label.to_numpy(), used.anchor.to_numpy())
    assert found == expected and len(expected) > 100


def test_hard_negatives_without_anchors_positives_or_rows(spark, vectors):
    df = steps(table(spark, vectors[:4], [0, 1, 2, 3], odd=False), 4)
    assert mine(df.withColumn("anchor", F.lit(True)), "vec_id", "label", "steps", "anchor").collect() == []
    assert mine(df.withColumn("anchor", F.lit(False)), "vec_id", "label", "steps", "anchor").collect() == []
    assert mine(df.where("false").withColumn("anchor", F.lit(True)), "vec_id", "label", "steps", "anchor").collect() == []


@pytest.mark.parametrize("width", [1, 12, 64, 100])
def test_products_lie_within_their_limits(width):
    rng = np.random.default_rng(width)
    left, right = rng.normal(size=(30, width)) * 50, np.concatenate([rng.normal(size=(40, width)), np.zeros((1, width))])
    guess, off = limits(encode(left, rotation(width), 4), encode(right, rotation(width), 3), width)
    assert (np.abs(guess - left @ right.T) <= off + 1e-9).all()
