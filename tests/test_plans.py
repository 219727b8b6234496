"""Physical plans of selected queries: column pruning at the scan and no pair-producing joins.

At the sizes the tests use, a plan that reads every column or builds a cartesian product
still finishes quickly, so results alone would not catch it; these tests read the plan.
"""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

import pytest
from natalstat.plans import  quality, reports


def formatted_plan(df) -> str:
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def extract_read_schemas(plan: str) -> list[set[str]]:
    """Column sets read from birth_extract, one per scan of that table."""
    schemas = []
    for block in plan.split("\n\n"):
        if "Scan parquet" in block and "birth_extract" in block:
            m = re.search(r"ReadSchema: struct<(.*)>", block)
            schemas.append({field.split(":")[0] for field in m.group(1).split(",")})
    return schemas


PRUNED = {
    "late_records_by_state": (quality.run_late_records_by_state,
                              {"source_file", "published_at", "CONTADOR", "DTNASC", "DTRECEBIM"}),
    "release_revision_summary": (quality.run_release_revision_summary,
                                 {"source_file", "published_at", "CONTADOR", "CODANOMAL"}),
    "map_overall": (reports.run_map_overall,
                    {"source_file", "published_at", "CONTADOR", "CODMUNRES", "DTNASC", "CODANOMAL"}),
}


@pytest.mark.parametrize("name", sorted(PRUNED))
def test_scan_reads_only_needed_columns(spark, small, name):
    run, allowed = PRUNED[name]
    schemas = extract_read_schemas(formatted_plan(run(spark, small)))
    assert schemas, "no scan of birth_extract in the plan"
    for cols in schemas:
        assert cols <= allowed, sorted(cols - allowed)


JOINED = {
    **{name: run for name, (run, _) in PRUNED.items()},
    "quarantine_rows": quality.run_quarantine_rows,
    "rate_by_state_region": reports.run_rate_by_state_region,
}


@pytest.mark.parametrize("name", sorted(JOINED))
def test_no_pair_producing_joins(spark, small, name):
    plan = formatted_plan(JOINED[name](spark, small))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_births_are_derived_in_short_methods(spark, inputs):
    """Operators with a codegen id share one method, which is too long for the JVM to compile if it derives all columns."""
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # an adaptive plan has no codegen ids before it runs
    try:
        plan = formatted_plan(inputs.births(with_entry=True))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert re.search(r"^\(\d+\) Project\s*$", plan, re.MULTILINE)
