"""Field completeness, coding shifts, adjusted rates and catchments against plain Python; all records are made up."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter

import pytest

from natalstat import rules
from natalstat.plans.catchments import birth_catchments
from natalstat.plans.coding import coding_shifts, field_completeness
from natalstat.plans.standardisation import adjusted_state_rates
from natalstat.sources.tables import Lookups

RAW = "source_file string, published_at timestamp, " + ", ".join(f"{c} string" for c in rules.RAW_COLUMNS)
BOOK = [("SEXO", "1", "Masculino"), ("SEXO", "2", "Feminino"), ("SEXO", "9", "IGNORADO"), ("RACACOR", "1", "Branca"), ("RACACOR", "4", "Parda")]


@pytest.fixture(scope="module")
def records():
    rng = random.Random(12)
    values = ["1", "2", " 4 ", "9", "99", " 099", "9999", "110000", "350001", "", "  ", None]
    rows = []
    for i in range(1_500):
        row = {c: rng.choice(values) for c in rules.RAW_COLUMNS} | {"CONTADOR": str(i), "DTNASC": rng.choice(["01022015", "01022016", "x"])}
        year = rng.choice([2014, 2015, 2016, 2018])
        if year == 2016:
            row |= {"SEXO": "1", "TPROBSON": rng.choice("12")}
        if year == 2015:
            row["TPROBSON"] = None
        rows.append({"source_file": f"dn_{rng.choice(['SP', 'RJ'])}_{year}_def_0.csv", "published_at": dt.datetime(2020, 1, 1), **row})
    return rows


@pytest.fixture(scope="module")
def lookups(spark):
    places = spark.createDataFrame([(350001, "São Paulo", 1.0, 1.0), (110000, "Rondônia", None, None)], "codmunres int, mun_res_uf string, mun_res_lat double, mun_res_area double")
    return Lookups(spark.createDataFrame(BOOK, "column_name string, code string, label string"), places, None)


def test_field_completeness(spark, records, lookups):
    found = {(r["ano_nasc"], r["mun_res_uf"], r["field"]): r for r in field_completeness(spark.createDataFrame([tuple(r.values()) for r in records], RAW), lookups).collect()}
    group = lambda r: ({"x": None}.get(r["DTNASC"], r["DTNASC"][4:]), {"350001": "São Paulo", "110000": "Rondônia"}.get(r["CODMUNRES"]))
    known = {"SEXO": {"1", "2"}, **dict.fromkeys(("RACACOR", "RACACORN", "RACACOR_RN"), {"1", "4"})}
    nine = {"IDANOMAL", "LOCNASC", "ESTCIVMAE", "ESCMAE2010", "KOTELCHUCK"}
    high = {"IDADEMAE", "IDADEPAI", "APGAR1", "APGAR5", "CONSPRENAT", "MESPRENAT", "QTDFILVIVO", "QTDFILMORT", "QTDGESTANT", "QTDPARTNOR", "QTDPARTCES"}

    def state(c, v):
        v = (v or "").strip()
        if not v:
            return "missing"
        odd = (c in known and v not in known[c]) or (c in nine and v == "9") or (c in high and v.lstrip("0") == "99")
        return "unknown" if odd or (c == "PESO" and v == "9999") or (c in ("CODMUNRES", "CODMUNNASC") and v.endswith("0000")) else "known"

    births = Counter(group(r) for r in records)
    fields = [c for c in rules.RAW_COLUMNS if c not in ("CONTADOR", "CODANOMAL")]
    states = Counter((group(r), c, state(c, r[c])) for r in records for c in fields)
    assert len(found) == len(births) * len(fields)
    for (year, uf, field), r in found.items():
        g = (year and str(year), uf)
        assert (r["births"], r["missing"], r["unknown"]) == (births[g], states[g, field, "missing"], states[g, field, "unknown"]), (g, field)
        assert r["known_pct"] == pytest.approx(100 * states[g, field, "known"] / births[g])


def test_coding_shifts(spark, records, lookups):
    found = {(r["state"], r["year"], r["field"]): r for r in coding_shifts(spark.createDataFrame([tuple(r.values()) for r in records], RAW), lookups).collect()}
    place = lambda r: (r["source_file"][3:5], int(r["source_file"][6:10]))
    births = Counter(place(r) for r in records)
    fields = ["SEXO", "RACACOR", "RACACORN", "RACACOR_RN", "IDANOMAL", "LOCNASC", "ESTCIVMAE", "ESCMAE2010", "KOTELCHUCK", "TPROBSON"]
    assert set(found) == {(s, y, f) for s in ("SP", "RJ") for y in (2015, 2016) for f in fields}
    for (s, y, f), r in found.items():
        now, before = (Counter((x[f] or "").strip() for x in records if place(x) == (s, when)) for when in (y, y - 1))
        n, m = births[s, y], births[s, y - 1]
        assert (r["births"], r["previous_births"], r["n_values"]) == (n, m, len(now | before))
        assert r["distance"] == pytest.approx(sum(abs(now[v] / n - before[v] / m) for v in now | before) / 2)
        cells = [(c[v], (now[v] + before[v]) * t / (n + m)) for v in now | before for c, t in ((now, n), (before, m))]
        assert r["chi_square"] == pytest.approx(sum((o - e) ** 2 / e for o, e in cells), abs=1e-9)
    assert found["SP", 2016, "TPROBSON"]["distance"] == 1


def test_adjusted_state_rates(spark):
    rng = random.Random(7)
    schooling, plurality = ["Nenhuma", "8 a 11 anos", None], ["Única", "Dupla", None]
    rows = [(rng.choice([2020, 2021, None]), rng.choice(["A", "B", "B", None]), rng.choice([None, 15, 20, 40]), rng.choice(schooling), rng.choice(plurality)) for _ in range(4_000)] + [(2022, "A", 20, None, None)]
    rows = [(*r, "sim" if rng.random() < (0.1 if r[2] == 40 else 0.02) and r[0] != 2022 else "não") for r in rows]
    found = {(r["ano_nasc"], r["mun_res_uf"]): r for r in adjusted_state_rates(spark.createDataFrame(rows, "ano_nasc int, mun_res_uf string, idademae int, escmae string, gravidez string, idanomal string")).collect()}
    rows = [r for r in rows if r[0] and r[1]]
    assert set(found) == {r[:2] for r in rows}
    births, cases = (Counter(k for r in chosen for k in ((r[0],), r[:2], (r[0], *r[2:5]))) for chosen in (rows, [r for r in rows if r[5] == "sim"]))
    for (year, uf), r in found.items():
        expected = sum(cases[year, *x[2:5]] / births[year, *x[2:5]] for x in rows if x[:2] == (year, uf))
        c = cases[year, uf]
        assert (r["births"], r["cases"], r["expected"]) == (births[year, uf], c, pytest.approx(expected))
        if not expected:
            assert (r["ratio"], r["lower"], r["upper"], r["adjusted_rate"]) == (None,) * 4
            continue
        limit = lambda n, z: n * (1 - 1 / (9 * n) + z / (3 * math.sqrt(n))) ** 3 / expected
        assert r["ratio"] == pytest.approx(c / expected) and r["adjusted_rate"] == pytest.approx(c / expected * cases[year,] / births[year,] * 1e5)
        assert (r["lower"], r["upper"]) == (pytest.approx(limit(c, -1.96) if c else 0), pytest.approx(limit(c + 1, 1.96)))
    assert (2022, "A") in found


def test_catchments_end_in_loops(spark):
    """A way of 70 municipalities into a loop of three, a pair, one that keeps its mothers, and random ones."""
    rng = random.Random(2)
    links = [(i, i + 1) for i in range(100, 172)] + [(172, 170), (300, 301), (301, 300), (400, 400), (401, 400)] + [(rng.randrange(500, 560), rng.randrange(500, 560)) for _ in range(300)]
    births = [(a, b, rng.choice(["sim", "não"])) for a, b in links for _ in range(2)] + [(301, 999, "sim"), (None, 5, "sim"), (110000, 5, "sim"), (5, 110000, "sim")]
    found = {r["codmunres"]: r for r in birth_catchments(spark.createDataFrame(births, "codmunres int, codmunnasc int, idanomal string")).collect()}
    kept = [b for b in births if b[0] and b[0] % 10_000 and b[1] % 10_000]
    flows = Counter(b[:2] for b in kept)
    assert set(found) == {c for b in kept for c in b[:2]}
    target = {c: min(((-n, b) for (a, b), n in flows.items() if a == c), default=(0, c))[1] for c in found}

    def loop(c):
        seen = []
        while c not in seen:
            seen.append(c)
            c = target[c]
        return min(seen[seen.index(c) :])

    for c, r in found.items():
        assert (r["destination"], r["catchment"]) == (target[c], loop(c))
        assert (r["births"], r["cases"]) == (sum(b[0] == c for b in kept), sum(b[0] == c and b[2] == "sim" for b in kept))
        members = [b for b in kept if loop(b[0]) == loop(c)]
        assert (r["catchment_births"], r["catchment_cases"]) == (len(members), sum(b[2] == "sim" for b in members))
        assert r["incidencia"] == (pytest.approx(1e5 * r["catchment_cases"] / len(members)) if members else None)
    assert found[100]["catchment"] == 170 and found[999]["incidencia"] is None
