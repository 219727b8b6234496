"""Every rate, map, dashboard and trend job against plain Python counts over made-up births."""

from __future__ import annotations

import random
from bisect import bisect_left
from collections import Counter

import pytest
from test_reports import brute_mann_kendall, close

from natalstat.plans import reports, trends
from natalstat.plans.context import Inputs

UNKNOWN = "não informado"
SCHOOLING = ["Nenhum", "Nenhuma", "1 a 3 anos", "4 a 7 anos", "8 a 11 anos", "12 ou mais", "Ignorado", "other", None]
GESTATION = ["Menos de 22 semanas", "22 a 27 semanas", "28 a 31 semanas", "32 a 36 semanas", "37 a 41 semanas", "42 semanas ou mais", None]
GROUPS = [
    "defeitos_tubo_neural", "microcefalia", "cardiopatias_congenitas", "fendas_orais", "defeitos_orgaos_genitais",
    "defeitos_membros", "defeitos_parede_abdominal", "sindorme_down",
]
# The share of births with an anomaly by state, so that rates fall in every class.
STATES = {"São Paulo": 0.5, "Amazonas": 0.3, "Rio Grande do Norte": 0.12, "Bahia": 0.03, "Acre": 0.004, "Nowhere": 0.2, None: 0.1}
SHAPES = {"São Paulo": "São Paulo", "Amazonas": "Amazônas", "Rio Grande do Norte": "Rio Grande Do Norte", "Bahia": "Bahia", "Acre": "Acre"}
REGIONS = {"São Paulo": "Sudeste", "Amazonas": "Norte", "Rio Grande do Norte": "Nordeste", "Bahia": "Nordeste", "Acre": "Norte"}
SCHEMA = """ano_nasc int, mun_res_uf string, idanomal string, anomal_prioritarias string, idademae int, qtdfilmort int, apgar5 int,
peso int, escmae string, gestacao string, gravidez string, parto string, sexo string, consultas string, racacormae string,
race_rn string, major_group string, major_label string, subgroup_label string"""


def band(column, limits, labels, missing):
    return lambda b: missing if b[column] is None else labels[sum(b[column] >= x for x in limits)]


def schooling(b):
    label = b["escmae"]
    return UNKNOWN if label is None else {"Nenhuma": "Nenhum", "other": None}.get(label, label)


def gestation(b):
    label = b["gestacao"]
    return UNKNOWN if label is None else {**dict.fromkeys(GESTATION[:3], "Menor que 37 semanas"), GESTATION[3]: None}.get(label, label)


STRATA = {
    "age": band("idademae", [18, 35], ["menor de 18", "de 18 a 34", "maior ou igual a 35"], UNKNOWN),
    "losses": band("qtdfilmort", [1, 2], ["Nenhum", "1", "≥2"], "Ignorado"),
    "apgar": band("apgar5", [7], ["menor que 7", "maior ou igual a 7"], UNKNOWN),
    "weight": band("peso", [2500], ["menor que 2500", "maior ou igual a 2500"], UNKNOWN),
    "schooling": schooling,
    "gestation": gestation,
    "plurality": lambda b: {"única": "Única", "other": None}.get(b["gravidez"], b["gravidez"]),
    "sex": lambda b: b["sexo"] if b["sexo"] in ("Feminino", "Masculino") else UNKNOWN,
    **{c: lambda b, c=c: b[c] for c in ("escmae", "parto", "consultas", "racacormae", "race_rn", "major_label", "subgroup_label")},
}


@pytest.fixture(scope="module")
def facts():
    rng = random.Random(5)
    rows = []
    for _ in range(12_000):
        state = rng.choice(list(STATES))
        case = rng.random() < STATES[state]
        group = rng.choice(["6", "2", None])
        rows.append({
            "ano_nasc": rng.choice([None, 2015, 2016, 2021, 2022, 2023, 2023]), "mun_res_uf": state, "idanomal": "sim" if case else "não",
            "anomal_prioritarias": rng.choice([*GROUPS[:7], "outras_anomalias"]) if case else None,
            "idademae": rng.choice([None, 12, 17, 18, 34, 35, 99]), "qtdfilmort": rng.choice([None, 0, 1, 2, 99]), "apgar5": rng.choice([None, 0, 6, 7, 99]),
            "peso": rng.choice([None, 400, 2499, 2500, 9999]), "escmae": rng.choice(SCHOOLING), "gestacao": rng.choice(GESTATION),
            "gravidez": rng.choice(["Única", "única", "Dupla", "Tripla e mais", "other", None]), "parto": rng.choice(["Vaginal", "Cesáreo", None]),
            "sexo": rng.choice(["Feminino", "Masculino", "Ignorado", None]), "consultas": rng.choice(["Nenhuma", "1 a 3 vezes", "7 ou mais vezes", None]),
            "racacormae": rng.choice(["Branca", "Ignorado", None]), "race_rn": rng.choice(["Branca", "Preta", UNKNOWN]),
            "major_group": group, "major_label": group and f"major {group}", "subgroup_label": group and rng.choice([f"sub {group}1", f"sub {group}2", None]),
        })
    return rows


@pytest.fixture
def run(spark, inputs, facts, monkeypatch):
    """Runs a job on the made-up births; the lookups are those of the test tables."""
    names = [part.split()[0] for part in SCHEMA.replace("\n", " ").split(",")]
    table = spark.createDataFrame([tuple(b[n] for n in names) for b in facts], SCHEMA).coalesce(2)
    monkeypatch.setattr(Inputs, "read", classmethod(lambda cls, *_: inputs))
    monkeypatch.setattr(Inputs, "births", lambda self, **_: table)
    return lambda job, **options: job(spark, "", **options)


def rates(births, keys, undefined=None, both=True):
    """(cases, others, rate) by key; with both, a rate needs cases and others."""
    count = Counter((tuple(k(b) for k in keys), b["idanomal"]) for b in births)
    out = {}
    for key in {k for k, _ in count}:
        c, o = count[key, "sim"], count[key, "não"]
        out[key] = (c, o, c / (c + o) * 100_000 if (c and o if both else c + o) else undefined)
    return out


def classed(rate, cuts, labels, none):
    return labels[bisect_left(cuts, rate)] if rate else none


FACTOR = ([1000, 5000, 10000, 20000, 30000, 40000], ["0-1000", "1000-5000", "5000-10000", "10000-20000", "20000-30000", "30000-40000", ">40000"], "Sem informação")
OVERALL = ([500, 1000, 1500, 2000], ["< 500", "500-1000", "1000-1500", "1500-2000", "> 2000"], None)
BY_SCHOOLING = ([500, 1000, 2000, 3000, 4000], ["<500", "500-1000", "1000-2000", "2000-3000", "3000-4000", ">4000"], None)
PRIORITY = ([20, 40, 60, 80], ["< 20", "20-40", "40-60", "60-80", "> 80"], "Sem informação")


def year(b):
    return b["ano_nasc"]


def state(b):
    return b["mun_res_uf"]


def same(found, expected):
    """Equal keys, and equal values but for rounding."""
    assert found.keys() == expected.keys()
    for key, values in expected.items():
        assert len(values) == len(found[key])
        assert all(close(a, b) if isinstance(b, float) else a == b for a, b in zip(found[key], values, strict=True)), (key, found[key], values)


@pytest.mark.parametrize(("job", "stratum", "dropped"), [
    ("maternal_age", "age", [UNKNOWN]), ("fetal_losses", "losses", ["Ignorado"]), ("education", "schooling", [UNKNOWN, None]),
    ("prenatal_visits", "consultas", [None]), ("gestation", "gestation", [UNKNOWN, None]), ("plurality", "plurality", [None]),
    ("delivery", "parto", [None]), ("sex", "sex", [UNKNOWN]), ("apgar", "apgar", [UNKNOWN]), ("birth_weight", "weight", [UNKNOWN]),
    ("maternal_race", "racacormae", [None]), ("newborn_race", "race_rn", [UNKNOWN]), ("occupation", "major_label", [None]),
])
def test_national_rates(run, facts, job, stratum, dropped):
    of = STRATA[stratum]
    found = {(r.ano_nasc, r.stratum): (r.cases, r.non_cases, r.incidencia) for r in run(getattr(reports, f"run_rate_by_{job}")).collect()}
    same(found, rates([b for b in facts if of(b) not in dropped], [year, of]))


def test_farm_subgroups_have_a_rate_without_cases(run, facts):
    found = {(r.ano_nasc, r.stratum): (r.cases, r.non_cases, r.incidencia) for r in run(reports.run_rate_by_farm_subgroup).collect()}
    kept = [b for b in facts if b["major_group"] == "6" and b["subgroup_label"]]
    same(found, rates(kept, [year, STRATA["subgroup_label"]], both=False))


@pytest.mark.parametrize(("job", "stratum", "dropped", "scale", "filled", "at"), [
    ("maternal_age", "age", [UNKNOWN], FACTOR, 0.0, 2023), ("education", "escmae", [None], BY_SCHOOLING, 0.0, 2023),
    ("fetal_losses", "losses", [], FACTOR, 0.0, 2023), ("occupation", "major_label", [None], OVERALL, None, 2023),
    ("prenatal_visits", "consultas", [], OVERALL, None, 2023), ("gestation", "gestation", [UNKNOWN, None], FACTOR, 0.0, 2023),
    ("plurality", "plurality", [None], FACTOR, 0.0, 2023), ("delivery", "parto", [None], FACTOR, 0.0, 2023),
    ("sex", "sex", [UNKNOWN], FACTOR, 0.0, 2023), ("apgar", "apgar", [UNKNOWN], FACTOR, 0.0, 2016), ("birth_weight", "weight", [UNKNOWN], FACTOR, 0.0, 2023),
])
def test_map_layers(run, inputs, facts, job, stratum, dropped, scale, filled, at):
    of, layer = STRATA[stratum], getattr(reports, f"run_map_{job}")
    shapes = {r.name_state: r.geom for r in inputs.lookups.states.collect()}
    for chosen, rows in ((at, run(layer)), (2015, run(layer, year=2015))):
        kept = [b for b in facts if year(b) == chosen and of(b) not in dropped and (job != "prenatal_visits" or state(b))]
        expected = {k: (*v, classed(v[2], *scale), shapes.get(SHAPES.get(k[0])), chosen) for k, v in rates(kept, [state, of], filled).items()}
        same({(r.mun_res_uf, r.stratum): (r.cases, r.non_cases, r.incidencia, r.incidencia_categ, r.geom, r.ano_nasc) for r in rows.collect()}, expected)


def test_overall_map_and_state_rates(run, inputs, facts):
    kept = [b for b in facts if state(b)]
    shapes = {r.name_state: r.geom for r in inputs.lookups.states.collect()}
    layer = {(r.mun_res_uf,): (r.cases, r.non_cases, r.incidencia, r.incidencia_categ, r.geom) for r in run(reports.run_map_overall).collect()}
    same(layer, {k: (*v, classed(v[2], *OVERALL), shapes.get(SHAPES.get(k[0]))) for k, v in rates([b for b in kept if year(b) == 2023], [state]).items()})
    by_state = rates(kept, [year, state])
    found = {(r.ano_nasc, r.mun_res_uf): (r.cases, r.non_cases, r.incidencia, r.name_region) for r in run(reports.run_rate_by_state_region).collect()}
    same(found, {k: (*v, REGIONS.get(k[1])) for k, v in by_state.items()})
    regions = {(r.ano_nasc, r.name_region): (r.cases, r.non_cases, r.incidencia) for r in run(reports.run_rate_by_region).collect()}
    same(regions, rates([b for b in kept if state(b) in REGIONS], [year, lambda b: REGIONS[state(b)]]))
    matrix = {(int(y), r["mun_res_uf"]): (r[y],) for r in run(reports.run_rate_state_year_matrix).collect() for y in r.asDict() if y != "mun_res_uf"}
    same(matrix, {k: (v[2],) for k, v in by_state.items() if k[0]})


def priority_grid(facts, undefined):
    cases, others = Counter((year(b), state(b), b["anomal_prioritarias"]) for b in facts), Counter((year(b), state(b)) for b in facts if b["idanomal"] == "não")
    out = {}
    for y in {year(b) for b in facts}:
        for s in {state(b) for b in facts}:
            for g in GROUPS:
                c, o = cases[y, s, g], others[y, s]
                rate = c / (c + o) * 100_000 if c + o else undefined
                out[y, s, g] = (c, o, rate, classed(rate, *PRIORITY))
    return out


DASHBOARD = {
    "maternal_age": ("age", []), "education": ("escmae", []), "fetal_losses": ("losses", []), "prenatal_visits": ("consultas", []),
    "gestation": ("gestation", [UNKNOWN, None]), "plurality": ("plurality", [None]), "delivery": ("parto", [None]),
    "sex": ("sex", [UNKNOWN]), "apgar": ("apgar", [UNKNOWN]), "birth_weight": ("weight", [UNKNOWN]),
}


def dashboard_table(facts, name):
    of, dropped = STRATA[DASHBOARD[name][0]], DASHBOARD[name][1]
    found = rates([b for b in facts if of(b) not in dropped], [year, state, of])
    return {k: (*v, classed(v[2], *FACTOR)) for k, v in found.items()}


def test_exported_maps_equal_each_layer_and_year(run, facts):
    exported = {}
    for r in run(reports.run_map_export).collect():
        exported.setdefault((r.layer, r.ano_nasc), {})[r.mun_res_uf, r.stratum] = (r.cases, r.non_cases, r.incidencia, r.incidencia_categ, r.geom)
    jobs = [name for name in dir(reports) if name.startswith("run_map_") and name != "run_map_export"]
    assert len(jobs) == 13
    for job in jobs:
        for chosen in (2015, 2023):
            rows = [r.asDict() for r in run(getattr(reports, job), year=chosen).collect()]
            others = "unaffected" if job == "run_map_priority_group" else "non_cases"
            expected = {(r["mun_res_uf"], r.get("stratum")): (r["cases"], r[others], r["incidencia"], r["incidencia_categ"], r["geom"]) for r in rows}
            same(exported.pop((job.removeprefix("run_"), chosen)), expected)
    assert {y for _, y in exported} == {2016, 2021, 2022} and len(exported) == 3 * len(jobs)


def test_trends(run, facts):
    by = lambda of, dropped: {k: v[2] for k, v in rates([b for b in facts if of(b) not in dropped], [of, year]).items()}
    groups = Counter((b["anomal_prioritarias"], year(b)) for b in facts)
    others = Counter(year(b) for b in facts if b["idanomal"] == "não")
    series = {
        trends.run_trend_maternal_age: by(STRATA["age"], [UNKNOWN]), trends.run_trend_education: by(STRATA["escmae"], [None]),
        trends.run_trend_prenatal_visits: by(STRATA["consultas"], [None]), trends.run_sequential_mann_kendall: by(state, [None]),
        trends.run_trend_priority_groups: {(g, y): groups[g, y] / (groups[g, y] + n) * 100_000 for g in GROUPS for y, n in others.items()},
    }
    for job, points in series.items():
        expected = {}
        for name in {k[0] for k in points}:
            line = sorted((y, v) for (s, y), v in points.items() if s == name and y and v is not None)
            for (y, v), *found in zip(line, *brute_mann_kendall([v for _, v in line]), strict=True):
                expected[name, y] = (v, *found)
        same({(r.stratum, r.ano_nasc): (r.incidencia, r.u_forward, r.u_backward, r.is_crossing) for r in run(job).collect()}, expected)
