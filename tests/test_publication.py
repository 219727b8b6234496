"""The yearly publication: its tables, the figures that change, and stopped runs."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import functions as F

from natalstat.plans import publication, reports

COLUMNS = "report string, ano_nasc int, mun_res_uf string, stratum string, cases int, non_cases int, incidencia double"


def test_changed_figures_match_nulls_and_show_rows_of_one_side(spark):
    before = [("a", 2020, None, None, 1, 2, 0.5), ("a", 2021, "X", "s", 1, None, None), ("b", None, "X", "s", 3, 4, 1.0)]
    after = [("a", 2020, None, None, 1, 3, 0.4), ("a", 2021, "X", "s", 1, None, None), ("c", None, "X", "s", None, None, None)]
    found = publication.changed_figures(spark.createDataFrame(before, COLUMNS), spark.createDataFrame(after, COLUMNS))
    assert {tuple(r) for r in found.collect()} == {
        ("a", 2020, None, None, 1, 1, 2, 3, 0.5, 0.4),
        ("b", None, "X", "s", 3, None, 4, None, 1.0, None),
        ("c", None, "X", "s", None, None, None, None, None, None),
    }


def test_publications_replace_one_another_as_a_whole(spark, inputs, small, tmp_path):
    folder = str(tmp_path / "publication")
    assert publication.current_publication(spark, folder) is None
    older = replace(inputs, raw=inputs.raw.where("not source_file like '%_2023_def_%'"))
    before = {tuple(r[c] for c in publication.KEY): (r.cases, r.non_cases) for r in publication.publish(older, folder).collect()}
    first = publication.current_publication(spark, folder)
    inputs.births().limit(5).write.parquet(f"{folder}/{2**62}/births")  # a run that stopped halfway
    assert publication.current_publication(spark, folder) == first
    changed = publication.publish_release(inputs, folder)
    target = publication.current_publication(spark, folder)
    assert target not in (first, f"{folder}/{2**62}")
    after = {tuple(r[c] for c in publication.KEY): (r.cases, r.non_cases) for r in spark.read.parquet(f"{target}/dashboard").collect()}
    expected = {k for k in before.keys() | after.keys() if before.get(k) != after.get(k)}
    assert expected and {tuple(r[c] for c in publication.KEY) for r in changed.collect()} == expected
    rates = spark.read.parquet(f"{target}/rates")
    for name in ("rate_by_education", "rate_by_farm_subgroup", "rate_by_occupation", "rate_by_sex"):
        alone = getattr(reports, f"run_{name}")(spark, small)
        found = rates.where(F.col("series") == name).select(*alone.columns)
        assert sorted(map(tuple, found.collect()), key=str) == sorted(map(tuple, alone.collect()), key=str)
