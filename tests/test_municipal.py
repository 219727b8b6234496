"""Neighbourhoods, smoothed rates and misplaced municipalities against plain Python; all places here are made up."""

from __future__ import annotations

import math
import random
import struct

import pytest

from natalstat.plans.municipal import local_clusters, smoothed_rates
from natalstat.plans.placement import outside_state

PLACES = "codmunres int, mun_res_nome string, mun_res_uf string, mun_res_lat double, mun_res_lon double"
BIRTHS = "codmunres int, idanomal string"


@pytest.fixture(scope="module")
def places():
    """Municipalities close together, across cell edges, at the date line, at a pole, and without a place."""
    rng = random.Random(4)
    near = [(i, f"m{i}", f"s{i % 3}", -10 + rng.random() * 3, -50 + rng.random() * 3) for i in range(1, 121)]
    far = [(200, "a", "s1", 10.0, 179.9), (201, "b", "s1", 10.0, -179.9), (202, "c", "s1", 89.9, 0.0), (203, "d", "s1", 89.9, 180.0)]
    odd = [(300, "e", "s2", None, 1.0), (301, "f", "s2", float("nan"), 1.0), (20000, "unknown", "s2", None, None), (302, "g", "empty", 0.0, 0.0)]
    return near + far + odd


@pytest.fixture(scope="module")
def cases():
    rng = random.Random(5)
    births = [(rng.randint(1, 90) if rng.random() < 0.9 else 200, "sim" if rng.random() < 0.08 else "não") for _ in range(3_000)]
    return births + [(7, "sim")] * 40 + [(20000, "sim"), (None, "sim"), (999, "não"), (300, "sim")]


def km(a, b):
    """Angle between the two directions from the centre of the globe, by their vectors."""
    u, v = ([math.cos(math.radians(p[3])) * math.cos(math.radians(p[4])), math.cos(math.radians(p[3])) * math.sin(math.radians(p[4])), math.sin(math.radians(p[3]))] for p in (a, b))
    cross = [u[1] * v[2] - u[2] * v[1], u[2] * v[0] - u[0] * v[2], u[0] * v[1] - u[1] * v[0]]
    return 6371 * math.atan2(math.hypot(*cross), sum(x * y for x, y in zip(u, v, strict=True)))


@pytest.mark.parametrize("radius", [50, 400])
def test_local_clusters_equal_a_table_of_distances(spark, places, cases, radius):
    found = local_clusters(spark.createDataFrame(cases, BIRTHS), spark.createDataFrame(places, PLACES), radius)
    found = {r["codmunres"]: r for r in found.collect()}
    located = [p for p in places if p[3] is not None and not math.isnan(p[3])]
    assert set(found) == {p[0] for p in located}
    count = {p[0]: [sum(b[0] == p[0] for b in cases), sum(b == (p[0], "sim") for b in cases)] for p in located}
    n, c = (sum(v[i] for v in count.values()) for i in (0, 1))
    for p in located:
        inside = [count[q[0]] for q in located if km(p, q) <= radius]
        births, hits = (sum(v[i] for v in inside) for i in (0, 1))
        row = found[p[0]]
        assert (row["municipalities"], row["births"], row["cases"]) == (len(inside), births, hits)
        expected = births * c / n
        assert row["expected"] == pytest.approx(expected)
        risk = (hits / births) / ((c - hits) / (n - births)) if births and n > births and c > hits else None
        assert row["relative_risk"] == pytest.approx(risk)
        llr = hits * math.log(hits / expected) + ((c - hits) * math.log((c - hits) / (c - expected)) if c > hits else 0) if hits > expected else 0
        assert row["llr"] == pytest.approx(llr, abs=1e-9)
    assert found[200]["municipalities"] == found[202]["municipalities"] == 2
    if radius == 50:  # the births added around one place stand out in a small circle only
        top = max(located, key=lambda p: found[p[0]]["llr"])
        assert found[top[0]]["llr"] > 20 and km(top, places[6]) <= radius


def test_local_clusters_without_births(spark, places):
    rows = local_clusters(spark.createDataFrame([], BIRTHS), spark.createDataFrame(places, PLACES)).collect()
    assert len(rows) == 125 and all(r["births"] == 0 and r["expected"] is None and r["relative_risk"] is None and r["llr"] == 0 for r in rows)


def test_smoothed_rates_equal_a_direct_fit(spark, places, cases):
    rows = smoothed_rates(spark.createDataFrame(cases, BIRTHS), spark.createDataFrame(places, PLACES)).collect()
    assert {r["codmunres"] for r in rows} == {p[0] for p in places} - {20000}
    for state in ("s0", "s1", "s2"):
        own = [r for r in rows if r["mun_res_uf"] == state]
        full = [(r["births"], r["cases"]) for r in own if r["births"]]
        total = sum(b for b, _ in full)
        mean = sum(c for _, c in full) / total
        between = max(0, sum(b * (c / b - mean) ** 2 for b, c in full) / total - mean / (total / len(full)))
        for r in own:
            b, rate = r["births"], r["cases"] / r["births"] if r["births"] else None
            weight = between / (between + mean / b) if b and between else 0
            assert r["state_rate"] == pytest.approx(mean * 1e5)
            assert r["raw_rate"] == pytest.approx(rate * 1e5 if b else None)
            assert r["smoothed_rate"] == pytest.approx((mean + weight * (rate - mean)) * 1e5 if b else mean * 1e5)
    empty = next(r for r in rows if r["mun_res_uf"] == "empty")
    assert empty["births"] == 0 and empty["smoothed_rate"] is None and empty["state_rate"] is None
    large = next(r for r in rows if r["codmunres"] == 200)
    assert abs(large["smoothed_rate"] - large["raw_rate"]) < 0.1 * large["raw_rate"]


def polygon(*rings, order="<"):
    body = b"".join(struct.pack(f"{order}I", len(r)) + b"".join(struct.pack(f"{order}dd", *p) for p in r) for r in rings)
    return bytes([order == "<"]) + struct.pack(f"{order}II", 3, len(rings)) + body


def square(x, y, size):
    return [(x, y), (x + size, y), (x + size, y + size), (x, y + size), (x, y)]


def test_places_outside_their_state(spark):
    ring, hole = square(-50, -10, 4), square(-49, -9, 1)
    star = [(-40, 0), (-38, 5), (-36, 0), (-41, 3), (-35, 3), (-40, 0)]
    shapes = [
        ("São João", polygon(ring, hole)), ("Beta", polygon(star, order=">")),
        ("Gama", b"\x01" + struct.pack("<II", 6, 2) + polygon(square(-48, -8, 6)) + polygon(square(10, 10, 1), order=">")), ("None", None),
    ]
    rng = random.Random(1)
    names = ["sao joao", "BETA", "Gama", "unheard of", "None"]
    places = [(i, f"m{i}", names[i % 5], rng.uniform(-11, 6), rng.uniform(-51, -34)) for i in range(400)] + [(500, "x", "Gama", 10.5, 10.5), (501, "y", "Gama", None, 1.0), (502, "z", "BETA", -7.5, -47.5)]
    states = spark.createDataFrame(shapes, "name_state string, geom binary")
    found = outside_state(spark.createDataFrame([(3, "sim"), (3, "não"), (5, "não")], BIRTHS), spark.createDataFrame(places, PLACES), states)
    found = {r["codmunres"]: r for r in found.collect()}

    def inside(rings, x, y):
        """Turns of all edges as seen from the point: odd sums of crossings, by the side of each edge."""
        odd = False
        for r in rings:
            for (x1, y1), (x2, y2) in zip(r, r[1:], strict=False):
                if min(y1, y2) <= y < max(y1, y2) and ((x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)) * (1 if y2 > y1 else -1) > 0:
                    odd = not odd
        return odd

    rings = {"São João": [ring, hole], "Beta": [star], "Gama": [square(-48, -8, 6), square(10, 10, 1)], "None": []}
    own = dict(zip(names, ["São João", "Beta", "Gama", None, "None"], strict=True))
    expected = {}
    for code, _, state, y, x in places:
        if own[state] and y is not None:
            holding = sorted(s for s, r in rings.items() if inside(r, x, y))
            if own[state] not in holding:
                expected[code] = holding
    assert {code: r["found_in"] for code, r in found.items()} == expected
    assert any(len(v) > 1 for v in expected.values()) and [] in expected.values() and 500 not in found
    assert all(r["births"] == {3: 2, 5: 1}.get(code, 0) for code, r in found.items())
