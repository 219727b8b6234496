"""Surge alerts, early estimates and code pairs against plain Python; all births here are made up."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from fractions import Fraction
from itertools import combinations
from math import comb

import pytest
from pyspark.sql import functions as F

from natalstat import rules
from natalstat.functions import binomial_upper_tail
from natalstat.plans.surveillance import nowcast, surge_alerts
from natalstat.plans.syndromes import code_pairs


def exact_tail(k, n, p):
    return float(sum(comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k, n + 1)))


def test_binomial_tail_equals_exact_sums(spark):
    rng = random.Random(2)
    rows = [(k, n, b, m) for n in (0, 1, 2, 7, 60, 400) for k in {0, 1, n // 60, n // 2, n} for b, m in ((1, 60), (5, 5), (300, 7), (rng.randint(1, 99), 999), (3, 0)) if k <= n]
    found = spark.createDataFrame(rows, "k long, n long, b long, m long").withColumn("p", binomial_upper_tail(F.col("k"), F.col("n"), F.col("b") / (F.col("b") + F.col("m"))))
    for k, n, b, m, p in found.collect():
        assert p == pytest.approx(exact_tail(k, n, Fraction(b, b + m)), rel=1e-9, abs=1e-13), (k, n, b, m)


def test_binomial_tail_of_large_counts_nears_the_normal_one(spark):
    row = spark.range(1).select(binomial_upper_tail(F.lit(501_000), F.lit(1_000_000), F.lit(0.5)).alias("p")).first()
    assert row["p"] == pytest.approx(0.0228, abs=3e-4)


@pytest.fixture(scope="module")
def dated():
    """Births over eight years in two states, one of them with empty months and a month of many cases."""
    rng = random.Random(9)
    groups = [None, rules.OTHER_ANOMALIES, *rules.PRIORITY_LABELS]
    rows = []
    for _ in range(6_000):
        day = dt.date(2010, 1, 1) + dt.timedelta(days=rng.randrange(8 * 365))
        state = "A" if rng.random() < 0.9 else "B"
        rows.append((state if rng.random() < 0.99 else None, day if rng.random() < 0.99 else None, rng.choices(groups, [200, 5, *range(1, 9)])[0]))
    return rows + [("A", dt.date(2016, 5, 3), "microcefalia")] * 12


def test_surge_alerts_equal_plain_counts(spark, dated):
    found = surge_alerts(spark.createDataFrame(dated, "mun_res_uf string, dtnasc date, anomal_prioritarias string")).collect()
    number = lambda d: d.year * 12 + d.month
    births = Counter((s, number(d)) for s, d, _ in dated if s and d)
    cases = Counter((s, number(d), g) for s, d, g in dated if s and d)
    assert len(found) == 8 * len(births) == len({(r["mun_res_uf"], r["stratum"], r["month"]) for r in found})
    for r in found:
        s, m, g = r["mun_res_uf"], number(r["month"]), r["stratum"]
        past = range(m - 60, m)
        b, c, pb, pc = births[s, m], cases[s, m, g], sum(births[s, i] for i in past), sum(cases[s, i, g] for i in past)
        assert r["month"].day == 1
        assert (r["births"], r["cases"], r["baseline_births"], r["baseline_cases"]) == (b, c, pb, pc)
        assert r["expected"] == (pytest.approx(b * pc / pb) if pb else None)
        assert r["p_value"] == pytest.approx(exact_tail(c, c + pc, Fraction(b, b + pb)) if c else 1, rel=1e-6, abs=1e-12)
        assert r["alert"] == (r["p_value"] < 0.001)
    assert ("A", "microcefalia", dt.date(2016, 5, 1)) in {(r["mun_res_uf"], r["stratum"], r["month"]) for r in found if r["alert"]}


RECEIVED = "mun_res_uf string, ano_nasc int, dtnasc date, dtrecebim date, idanomal string"


@pytest.fixture(scope="module")
def received():
    """Births of six years, received after delays of up to two years; cases later than others."""
    rng = random.Random(11)
    rows = []
    for _ in range(9_000):
        day = dt.date(2012, 1, 1) + dt.timedelta(days=rng.randrange(6 * 365))
        case = rng.random() < 0.05
        late = int(rng.expovariate(1 / 70))
        rows.append((rng.choice("AAB"), day.year, day, day + dt.timedelta(days=late - 5), "sim" if case else "não"))
    return rows + [(None, 2013, rows[0][2], rows[0][3], "sim"), ("A", None, None, rows[0][3], "sim"), ("A", 2013, dt.date(2013, 5, 1), None, "sim"), ("C", 2014, dt.date(2014, 12, 1), dt.date(2016, 1, 1), "sim")]


def test_nowcast_equals_plain_sums(spark, received):
    found = {(r["mun_res_uf"], r["ano_nasc"]): r for r in nowcast(spark.createDataFrame(received, RECEIVED)).collect()}
    number = lambda d: d.year * 12 + d.month
    rows = [(s, y, number(d), number(r) - number(d), i == "sim") for s, y, d, r, i in received if s and d and r and number(r) >= number(d)]
    assert set(found) == {(s, y) for s, y, *_ in rows}
    for (state, year), r in found.items():
        cutoff = (year + 1) * 12 + 3
        known = [x for x in rows if x[0] == state and x[2] + x[3] <= cutoff]
        settled = [x[3] for x in known if x[2] <= cutoff - 24]
        own = [x for x in known if x[1] == year]
        assert (r["known_births"], r["known_cases"]) == (len(own), sum(x[4] for x in own))
        assert (r["final_births"], r["final_cases"]) == (sum(x[:2] == (state, year) for x in rows), sum(x[:2] == (state, year) and x[4] for x in rows))
        for name, counted in (("births", own), ("cases", [x for x in own if x[4]])):
            shares = [sum(d <= cutoff - x[2] for d in settled) / len(settled) if settled else 0 for x in counted]
            assert r[f"estimated_{name}"] == (None if 0 in shares else pytest.approx(sum(1 / s for s in shares)))
    assert found["C", 2014]["known_births"] == found["C", 2014]["estimated_births"] == 0
    late = [r for (s, y), r in found.items() if s == "A" and y >= 2014]
    error = lambda c: sum(abs(r[c] - r["final_births"]) for r in late)
    assert error("estimated_births") < error("known_births") / 2


def test_records_after_the_cutoff_change_only_final_counts(spark, received):
    late = [("A", 2015, dt.date(2015, 3, 1), dt.date(2016, 4, 1), "sim")] * 50
    before, after = (nowcast(spark.createDataFrame(rows, RECEIVED)).where("mun_res_uf = 'A' and ano_nasc = 2015").first().asDict() for rows in (received, received + late))
    assert after.pop("final_births") == before.pop("final_births") + 50 and after.pop("final_cases") == before.pop("final_cases") + 50
    assert after == pytest.approx(before)


def test_code_pairs_equal_plain_counts(spark):
    rng = random.Random(3)
    codes = ["Q900", "Q210", "Q000", "q210", "Q54", "0", "Q566", "Çabc"]
    births = [";".join(rng.choices(codes, range(8, 0, -1), k=rng.randint(1, 6))) for _ in range(500)] + [None, "", "Q900", "Q900;Q900"]
    sets = [{c for c in (b or "").split(";") if len(c) == 4} for b in births]
    sets = [s for s in sets if len(s) > 1]
    single, both = Counter(c for s in sets for c in s), Counter(p for s in sets for p in combinations(sorted(s), 2))
    df = spark.createDataFrame([(b,) for b in births], "codanomal string")
    found = {(r["code_a"], r["code_b"]): r for r in code_pairs(df).collect()}
    assert {p: r["births_both"] for p, r in found.items()} == both
    for (a, b), r in found.items():
        assert (r["total"], r["births_a"], r["births_b"]) == (len(sets), single[a], single[b])
        assert r["expected"] == pytest.approx(single[a] * single[b] / len(sets)) and r["lift"] == pytest.approx(r["births_both"] / r["expected"])
    turned = spark.createDataFrame([(";".join([*reversed((b or "").split(";")), (b or "").split(";")[0]]),) for b in births], "codanomal string")
    assert {tuple(r) for r in code_pairs(turned).collect()} == {tuple(r) for r in found.values()}
    assert code_pairs(df.where("false")).collect() == []
