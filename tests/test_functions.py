"""Column builders on small hand-built rows, including odd values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from natalstat.functions import (
    age_band,
    anomaly_flag,
    classify,
    flag_agrees,
    losses_band,
    multiplicity,
    normalise_codes,
    parse_registry_date,
    priority_group,
    repair_menstrual_date,
    repair_mother_birth_date,
    to_int,
    weight_band,
    whole_years_between,
)
from natalstat import rules


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_to_int_reads_signed_digits_only(spark):
    values = [" 0850", "12", "-3", "+4", "1.5", "abc", "", "  ", None, "99", "9999", "1e3"]
    assert one_col(spark, values, to_int) == [850, 12, -3, 4, None, None, None, None, None, 99, 9999, None]


@pytest.mark.parametrize("read", [to_int, parse_registry_date, repair_mother_birth_date, repair_menstrual_date])
def test_numbers_and_dates_are_read_without_trimming_copies_of_the_text(spark, read):
    plan = spark.createDataFrame([(" 1022020 ",)], "c string").select(read("c"))._jdf.queryExecution().optimizedPlan().toString()
    assert "trim(" not in plan.lower()


@pytest.mark.parametrize("read", [parse_registry_date, repair_mother_birth_date, repair_menstrual_date])
def test_date_expressions_use_the_text_once(spark, read):
    assert str(read("born")).count("born") == 1


def test_only_registry_dates_are_read(spark):
    values = ["2015-02-01", "2015", "+1022015", "1022015.0", "1 022015", "\u00011022015", "\t1022015\n", "1022015\n1022015", ""]
    assert one_col(spark, values, parse_registry_date) == [None] * 6 + [dt.date(2015, 2, 1), None, None]


def test_parse_registry_date(spark):
    values = ["01022015", "1022015", "31022015", "00002015", "01010000", " 15062020 ", "abc", None, "123456789"]
    expected = [dt.date(2015, 2, 1), dt.date(2015, 2, 1), None, None, None, dt.date(2020, 6, 15), None, None, None]
    assert one_col(spark, values, parse_registry_date) == expected


def test_repair_mother_birth_date(spark):
    values = ["23030085", "23030000", "23030985", "23031985", "29020001", "29020000", None, "x"]
    expected = [dt.date(1985, 3, 23), dt.date(2000, 3, 23), dt.date(1985, 3, 23), dt.date(1985, 3, 23), None,
                dt.date(2000, 2, 29), None, None]
    assert one_col(spark, values, repair_mother_birth_date) == expected
    repaired = one_col(spark, ["23031985", "23032000"], repair_mother_birth_date)
    assert repaired == [dt.date(1985, 3, 23), dt.date(2000, 3, 23)]


def test_repair_menstrual_date(spark):
    values = ["14060015", "14060007", "14062015", "14060000", None]
    expected = [dt.date(2015, 6, 14), dt.date(7, 6, 14), dt.date(2015, 6, 14), None, None]
    assert one_col(spark, values, repair_menstrual_date) == expected


def test_normalise_codes_and_multiplicity(spark):
    values = ["Q900Q210", "Q690 Q050", "Q3600", "Q02", "Q90X", None, "q900"]
    codes = one_col(spark, values, normalise_codes)
    assert codes == ["Q900;Q210", "Q690;Q050", "Q360;0", "Q02", "Q900", None, "q900"]
    cats = one_col(spark, codes, multiplicity)
    assert cats == [rules.MULTIPLE, rules.MULTIPLE, rules.MULTIPLE, None, rules.ISOLATED, rules.NO_ANOMALY,
                    rules.ISOLATED]


def test_priority_group_precedence(spark):
    values = ["Q900;Q000", "Q200", "Q799", "q900", None, "Q020;Q350"]
    assert one_col(spark, values, priority_group) == [
        "defeitos_tubo_neural", "cardiopatias_congenitas", rules.OTHER_ANOMALIES, rules.OTHER_ANOMALIES, None,
        "microcefalia",
    ]


def test_anomaly_flag_ignores_recorded_flag(spark):
    df = spark.createDataFrame([("1", "Q900"), ("1", None), ("2", None), ("2", "Q900"), ("9", None), (None, "Q1")],
                               "r string, c string")
    rows = df.select(anomaly_flag("c").alias("f")).withColumn("ok", flag_agrees(F.lit(None), "f")).collect()
    assert [r.f for r in rows] == ["sim", "não", "não", "sim", "não", "sim"]
    agrees = df.select(flag_agrees("r", anomaly_flag("c"))).collect()
    assert [r[0] for r in agrees] == [True, False, True, False, False, False]


def test_bands_keep_sentinels_as_numbers(spark):
    assert one_col(spark, [17, 18, 34, 35, 99, None], age_band, "int") == [
        "menor de 18", "de 18 a 34", "de 18 a 34", "maior ou igual a 35", "maior ou igual a 35", "não informado"]
    assert one_col(spark, [None, 0, 1, 2, 99], losses_band, "int") == ["Ignorado", "Nenhum", "1", "≥2", "≥2"]
    assert one_col(spark, [2499, 2500, 9999, None], weight_band, "int") == [
        "menor que 2500", "maior ou igual a 2500", "maior ou igual a 2500", "não informado"]


def test_classify_is_closed_above(spark):
    values = [0.0, None, 500.0, 500.1, 2000.0, 2000.5]
    got = one_col(spark, values, lambda c: classify(c, rules.OVERALL_SCALE), "double")
    assert got == [None, None, "< 500", "500-1000", "1500-2000", "> 2000"]
    got = one_col(spark, [0.0, 0.000005, 20.0], lambda c: classify(c, rules.PRIORITY_SCALE), "double")
    assert got == [None, rules.NO_DATA, "< 20"]


def test_whole_years_between(spark):
    df = spark.createDataFrame(
        [(dt.date(1985, 3, 23), dt.date(2015, 3, 22)), (dt.date(1985, 3, 23), dt.date(2015, 3, 23)),
         (dt.date(2000, 2, 29), dt.date(2001, 2, 28)), (dt.date(2016, 1, 1), dt.date(2015, 1, 1)),
         (dt.date(2015, 6, 1), dt.date(2015, 5, 31))],
        "a date, b date",
    )
    assert [r[0] for r in df.select(whole_years_between("a", "b")).collect()] == [29, 30, 0, -1, -1]


def test_whole_years_between_against_brute_force(spark):
    import random
    from datetime import date, timedelta

    def whole_years(a, b):
        return b.year - a.year - (1 if (b.month, b.day) < (a.month, a.day) else 0)

    rng = random.Random(7)
    base = date(1900, 1, 1)
    pairs = [(date(2000, 2, 29), date(2001, 2, 28)), (date(2000, 2, 29), date(2001, 3, 1)),
             (date(2004, 2, 29), date(2000, 2, 29)), (date(1999, 12, 31), date(2000, 1, 1))]
    pairs += [(base + timedelta(days=rng.randrange(60000)), base + timedelta(days=rng.randrange(60000)))
              for _ in range(2000)]
    df = spark.createDataFrame(pairs, "a date, b date")
    got = [(r.a, r.b, r.n) for r in df.select("a", "b", whole_years_between("a", "b").alias("n")).collect()]
    assert all(n == whole_years(a, b) for a, b, n in got)
    assert df.select(whole_years_between(F.lit(None).cast("date"), "b")).first()[0] is None
