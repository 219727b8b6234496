"""The anomaly risk score and its evaluation; all births here are made up."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from natalstat.plans.models import FACTOR_COLUMNS, anomaly_risk_score, evaluate_scores, held_out_scores

FIELDS = {
    "idademae": "int", "qtdfilmort": "int", "apgar5": "int", "peso": "int", "escmae": "string", "gestacao": "string",
    "gravidez": "string", "sexo": "string", "parto": "string", "consultas": "string", "racacormae": "string",
}


def births(spark, years, mark=None, seed=1):
    """Births of the given years; with mark, a value of that field stands at the cases only."""
    rng = random.Random(seed)
    rows = []
    for entry in range(2_400):
        case = rng.random() < 0.06
        row = {"idademae": rng.randint(14, 45), "qtdfilmort": rng.randint(0, 3), "apgar5": rng.randint(5, 10), "peso": rng.randint(1500, 4000), "sexo": rng.choice(["Feminino", "Masculino"]), "parto": rng.choice(["Vaginal", "Cesáreo", None])}
        if mark:
            row[mark] = "Vaginal" if case else "Cesáreo"
        rows.append((entry, rng.choice(years), "sim" if case else "não", *[row.get(c) for c in FIELDS]))
    schema = "entry long, ano_nasc int, idanomal string, " + ", ".join(f"{c} {t}" for c, t in FIELDS.items())
    return spark.createDataFrame(rows, schema)


def plain_auc(rows):
    cases, others = ([r["probability"] for r in rows if r["label"] == v] for v in (1, 0))
    return sum((a > b) + (a == b) / 2 for a in cases for b in others) / (len(cases) * len(others)) if cases and others else None


def test_evaluation_equals_all_pairs(spark):
    scored, known = held_out_scores(births(spark, [2012, 2015, 2018, 2021, None]))
    found = {r["ano_nasc"]: r for r in evaluate_scores(scored, known).collect()}
    assert set(found) == {2018, 2021}  # the latest two years that occur
    share = known.agg(F.avg("label")).first()[0]
    for year, r in found.items():
        rows = scored.where(F.col("ano_nasc") == year).collect()
        assert (r["births"], r["cases"]) == (len(rows), sum(x["label"] for x in rows))
        assert r["auc"] == pytest.approx(plain_auc(rows))
        assert r["expected_cases"] == pytest.approx(sum(x["probability"] for x in rows))
        assert r["brier"] == pytest.approx(sum((x["probability"] - x["label"]) ** 2 for x in rows) / len(rows))
        assert r["brier_baseline"] == pytest.approx(sum((share - x["label"]) ** 2 for x in rows) / len(rows))


def test_auc_of_extreme_and_tied_scores(spark):
    rows = [(2020, float(i % 3 == 0), p) for i, p in enumerate([0.0, 0.0, 1.0, 1.0, 0.5, 0.5, 0.5, 0.01, 0.0101, 1e-9, 0.2, 0.2])] + [(2021, 0.0, 0.3)]
    scored = spark.createDataFrame(rows, "ano_nasc int, label double, probability double")
    found = {r["ano_nasc"]: r["auc"] for r in evaluate_scores(scored, scored.limit(3)).collect()}
    assert found == {2020: pytest.approx(plain_auc(scored.where("ano_nasc = 2020").collect())), 2021: None}


def test_a_value_that_marks_the_cases_is_learned(spark):
    found = evaluate_scores(*held_out_scores(births(spark, [2018, 2019, 2020, 2021], mark="parto"))).collect()
    assert len(found) == 2 and all(r["auc"] > 0.99 and r["brier"] < r["brier_baseline"] for r in found)


def test_no_scores_without_an_earlier_year(spark):
    df = births(spark, [2020, 2021])
    assert anomaly_risk_score(df).collect() == []
    assert evaluate_scores(*held_out_scores(df)).collect() == []
    assert "idanomal" not in FACTOR_COLUMNS
