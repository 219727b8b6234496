"""Reports over the fact table compared with brute-force computations in pandas and numpy."""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from natalstat import rules
from natalstat.functions import FLAG_COLUMNS
from natalstat.operators.trends import sequential_mann_kendall
from natalstat.plans import association, quality, reports
from natalstat.plans.strata import strata


def rate(c, o):
    return c / (c + o) * 100000.0 if c > 0 and o > 0 else None


def close(a, b, tol=1e-6):
    if a is None or b is None or (isinstance(a, float) and math.isnan(a)):
        return (a is None or (isinstance(a, float) and math.isnan(a))) and (b is None or (isinstance(b, float) and math.isnan(b)))
    return abs(a - b) <= tol * max(1.0, abs(a), abs(b))


def test_entry_is_one_to_n(births):
    n = births.count()
    keys = [r[0] for r in births.select("entry").collect()]
    assert sorted(keys) == list(range(1, n + 1))


def test_births_one_per_current_record(inputs, births):
    from natalstat.sources.extracts import current_rows

    assert births.count() == current_rows(inputs.raw).count()


def test_cases_by_multiplicity(births, births_pd):
    got = {(r.ano_nasc, r.category): r.n for r in reports.cases_by_multiplicity(births).collect()}
    df = births_pd
    exp = {}
    for (y, cat), n in df.groupby(["ano_nasc", "anomal_categ"], dropna=False).size().items():
        if cat in (rules.ISOLATED, rules.MULTIPLE):
            exp[(None if pd.isna(y) else int(y), cat)] = n
    for y, n in df[df.idanomal == "sim"].groupby("ano_nasc", dropna=False).size().items():
        exp[(None if pd.isna(y) else int(y), rules.ALL_ANOMALIES)] = n
    assert got == exp


def test_rate_by_maternal_age(births, births_pd):
    got = {(r.ano_nasc, r.stratum): (r.cases, r.non_cases, r.incidencia)
           for r in reports.stratum_rates(births, strata("age", "national")).collect()}
    df = births_pd.copy()
    age = df.idademae
    df["band"] = np.where(age.isna(), "não informado", np.where(age < 18, "menor de 18",
                          np.where(age < 35, "de 18 a 34", "maior ou igual a 35")))
    df = df[df.band != "não informado"]
    exp = {}
    for (y, b), g in df.groupby(["ano_nasc", "band"], dropna=False):
        c, o = int((g.idanomal == "sim").sum()), int((g.idanomal == "não").sum())
        exp[(None if pd.isna(y) else int(y), b)] = (c, o, rate(c, o))
    assert got.keys() == exp.keys()
    for k, v in exp.items():
        assert got[k][:2] == v[:2] and close(got[k][2], v[2])


def test_pivot_outcome_nulls_absent_counts(births, births_pd):
    got = {(r.ano_nasc, r.mun_res_uf): (r.sim, r.nao) for r in quality.pivot_outcome(births).collect()}
    exp = {}
    for (y, uf), g in births_pd.groupby(["ano_nasc", "mun_res_uf"], dropna=False):
        s, n = int((g.idanomal == "sim").sum()), int((g.idanomal == "não").sum())
        exp[(None if pd.isna(y) else int(y), None if pd.isna(uf) else uf)] = (s or None, n or None)
    assert got == exp


def test_anomaly_code_counts(births, births_pd):
    got = {(r.ano_nasc, r.code): r.births for r in quality.anomaly_code_counts(births).collect()}
    exp = {}
    for y, codes in zip(births_pd.ano_nasc, births_pd.codanomal):
        if codes is None:
            continue
        for code in set(codes.split(";")):
            key = (None if pd.isna(y) else int(y), code)
            exp[key] = exp.get(key, 0) + 1
    assert got == exp


def brute_mann_kendall(values):
    def forward(xs):
        out, t = [], 0
        for i, x in enumerate(xs, start=1):
            t += sum(1 for w in xs[: i - 1] if w < x)
            out.append(0.0 if i == 1 else (t - i * (i - 1) / 4) / math.sqrt(i * (i - 1) * (2 * i + 5) / 72))
        return out

    uf = forward(values)
    ub = [-u for u in reversed(forward(list(reversed(values))))]
    d = [a - b for a, b in zip(uf, ub)]
    cross = [d[i] == 0 or (i > 0 and d[i] * d[i - 1] < 0) for i in range(len(d))]
    return uf, ub, cross


def test_sequential_mann_kendall_against_brute_force(spark):
    # Made-up series for the test, with ties, a null value and a single-point series.
    rows = [("a", 2010 + i, v) for i, v in enumerate([3.0, 1.0, 4.0, 1.0, 5.0, 9.0, 2.0, 6.0])]
    rows += [("b", 2011, 2.0), ("b", 2010, 1.0), ("b", 2012, None), ("b", 2013, 0.5), ("c", 2015, 7.0)]
    df = spark.createDataFrame(rows, "stratum string, ano_nasc int, incidencia double")
    got = {(r.stratum, r.ano_nasc): r for r in sequential_mann_kendall(df).collect()}
    for key in ["a", "b", "c"]:
        pts = sorted((y, v) for s, y, v in rows if s == key and v is not None)
        uf, ub, cross = brute_mann_kendall([v for _, v in pts])
        for (y, _), f, b, x in zip(pts, uf, ub, cross):
            r = got[(key, y)]
            assert close(r.u_forward, f) and close(r.u_backward, b) and r.is_crossing == x
    assert len(got) == 8 + 3 + 1


@pytest.fixture(scope="module")
def flags_pd(births):
    return association.risk_flags(births).toPandas()


@pytest.fixture(scope="module")
def patterns(births):
    return association.flag_patterns(association.risk_flags(births)).cache()


def test_cochran_q_against_brute_force(patterns, flags_pd):
    s = flags_pd.dropna(subset=FLAG_COLUMNS)[FLAG_COLUMNS].to_numpy(dtype=float)
    k = s.shape[1]
    col, row = s.sum(axis=0), s.sum(axis=1)
    n = col.sum()
    q = (k - 1) * (k * (col ** 2).sum() - n ** 2) / (k * n - (row ** 2).sum())
    r = association.cochran_q(patterns).first()
    assert r.subjects == len(s) and r.k == 11 and r.df == 10
    assert close(r.q, q)


def test_pairwise_mcnemar_against_brute_force(patterns, flags_pd):
    s = flags_pd.dropna(subset=FLAG_COLUMNS)
    got = {(r.flag_a, r.flag_b): r for r in association.pairwise_mcnemar(patterns).collect()}
    assert len(got) == 55
    for a, b in combinations(FLAG_COLUMNS, 2):
        nb = int(((s[a] == 1) & (s[b] == 0)).sum())
        nc = int(((s[a] == 0) & (s[b] == 1)).sum())
        r = got[(a, b)]
        assert (r.b, r.c) == (nb, nc)
        chi = None if nb + nc == 0 else (0.0 if nb == nc else (abs(nb - nc) - 1) ** 2 / (nb + nc))
        assert close(r.chi2, chi)
        if chi is not None:
            assert close(r.p_value, math.erfc(math.sqrt(chi / 2)), 1e-6)
            assert close(r.p_adjusted, min(1.0, r.p_value * 55))


def test_cochran_armitage_against_brute_force(births, births_pd):
    got = {r.mun_res_uf: r for r in association.cochran_armitage(births).collect()}
    df = births_pd.dropna(subset=["ano_nasc", "mun_res_uf"])
    for uf, g in df.groupby("mun_res_uf"):
        t = g.groupby("ano_nasc").agg(r=("idanomal", lambda x: (x == "sim").sum()), n=("idanomal", "size"))
        s, r, n = t.index.to_numpy(float), t.r.to_numpy(float), t.n.to_numpy(float)
        p = r.sum() / n.sum()
        var = p * (1 - p) * ((n * s * s).sum() - (n * s).sum() ** 2 / n.sum())
        z = ((s * (r - n * p)).sum() / math.sqrt(var)) if var > 0 else None
        assert got[uf].years == len(t) and got[uf].births == int(n.sum())
        assert close(got[uf].z, z, 1e-6)


def test_chi2_tail_matches_closed_forms(spark):
    from pyspark.sql import functions as F

    from natalstat.functions import chi2_sf

    xs = [0.0, 0.5, 1.0, 3.84, 10.0, 50.0, 200.0]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    one = [r[0] for r in df.select(chi2_sf("x", 1)).collect()]
    two = [r[0] for r in df.select(chi2_sf("x", 2)).collect()]
    for x, a, b in zip(xs, one, two):
        assert close(a, math.erfc(math.sqrt(x / 2)), 1e-9) or abs(a - math.erfc(math.sqrt(x / 2))) < 1e-12
        assert abs(b - math.exp(-x / 2)) < 1e-12 or close(b, math.exp(-x / 2), 1e-9)
    assert df.select(chi2_sf(F.lit(-1.0), 1)).first()[0] is None


def test_rate_by_municipality(inputs, births, births_pd):
    got = {(r.ano_nasc, r.codmunres): (r.cases, r.non_cases, r.mun_res_uf)
           for r in reports.municipality_rates(births, inputs).collect()}
    df = births_pd.dropna(subset=["codmunres"])
    exp = {}
    for (y, m), g in df.groupby(["ano_nasc", "codmunres"], dropna=False):
        uf = g.mun_res_uf.iloc[0]
        exp[(None if pd.isna(y) else int(y), int(m))] = (
            int((g.idanomal == "sim").sum()), int((g.idanomal == "não").sum()), None if pd.isna(uf) else uf)
    assert got == exp


def test_year_prefilter_gives_the_same_layers(inputs):
    for year in (2016, 2023):
        for name in ("map_overall", "map_maternal_age"):
            full, early = (reports.map_layer(births, inputs, reports.LAYERS[name], year) for births in (inputs.births(), inputs.births(year=year)))
            assert full.exceptAll(early).count() == 0 and early.exceptAll(full).count() == 0


def test_adjusted_odds_ratios_against_per_birth_fit(spark, data_root):
    # The sf0.01 tables: in the smallest ones some flags have no cases, so no finite optimum exists.
    from natalstat.functions import binary_flags
    from natalstat.plans.association import FACTORS, OUTCOME, flag_patterns
    from natalstat.plans.context import Inputs
    from natalstat.plans.models import INTERCEPT, adjusted_odds_ratios

    births = Inputs.read(spark, f"{data_root}/sf0.01").births()
    flags = births.select("ano_nasc", *[expr.alias(name) for name, expr in binary_flags().items()])
    got = {r.term: r for r in adjusted_odds_ratios(flag_patterns(flags)).collect()}

    df = flags.toPandas().dropna(subset=[OUTCOME, *FACTORS])
    used = [c for c in FACTORS if df[c].nunique() > 1]
    x = np.column_stack([np.ones(len(df))] + [df[c].to_numpy(float) for c in used])
    y = df[OUTCOME].to_numpy(float)
    beta = np.zeros(x.shape[1])
    for _ in range(100):
        p = 1.0 / (1.0 + np.exp(-(x @ beta)))
        info = x.T @ (x * (p * (1 - p))[:, None])
        step = np.linalg.solve(info, x.T @ (y - p))
        beta += step
        if np.max(np.abs(step)) < 1e-10 * (1.0 + np.max(np.abs(beta))):
            break
    else:
        pytest.fail("the per-birth fit did not converge")
    p = 1.0 / (1.0 + np.exp(-(x @ beta)))
    se = np.sqrt(np.diag(np.linalg.inv(x.T @ (x * (p * (1 - p))[:, None]))))
    for name, b, s in zip([INTERCEPT, *used], beta, se):
        assert close(got[name].coefficient, b, 1e-6) and close(got[name].std_error, s, 1e-6), name
        assert close(got[name].odds_ratio, math.exp(b), 1e-6)
    for name in set(FACTORS) - set(used):
        assert got[name].coefficient is None
