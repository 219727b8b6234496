"""Queries over the raw tables compared row for row with their reference SQL in DuckDB."""

from __future__ import annotations

import pytest

from compare import duckdb_rows, multiset, spark_rows
from natalstat.plans import quality, steps
from natalstat.plans.reference_sql import reference_sql
from natalstat.sources.extracts import current_rows

QUERIES = {
    "current_release_rows": steps.run_current_release_rows,
    "cast_columns": steps.run_cast_columns,
    "anomaly_flag": steps.run_anomaly_flag,
    "join_municipality": steps.run_join_municipality,
    "dedupe_occupation_names": steps.run_dedupe_occupation_names,
    "occupation_hierarchy": steps.run_occupation_hierarchy,
    "harmonise_state_names": steps.run_harmonise_state_names,
    "state_to_region": steps.run_state_to_region,
    "state_dimension": steps.run_state_dimension,
    "release_revision_summary": quality.run_release_revision_summary,
    "late_records_by_state": quality.run_late_records_by_state,
    "quarantine_rows": quality.run_quarantine_rows,
}


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_reference_sql(spark, small, name):
    cols, expected = duckdb_rows(small, reference_sql()[name])
    got = spark_rows(QUERIES[name](spark, small), cols)
    assert multiset(got) == multiset(expected)


def test_current_rows_laws(inputs):
    cur = current_rows(inputs.raw)
    n = cur.count()
    assert n == cur.distinct().count()
    assert current_rows(cur).count() == n
    from pyspark.sql import functions as F

    from natalstat.sources.extracts import file_state, file_year
    per = cur.groupBy(file_state(), file_year()).agg(F.count_distinct("published_at")).collect()
    assert all(r[2] == 1 for r in per)
