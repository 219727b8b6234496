"""Re-sent records are told apart without moving the rows of the others; all records here are made up."""

from __future__ import annotations

import datetime as dt
import re

from natalstat import rules
from natalstat.sources.extracts import split_resent

WHEN = dt.datetime(2024, 3, 1)
KEYS = [("dn_SP_2023_def_0.csv", "1"), ("dn_SP_2023_def_0.csv", "2"), ("dn_SP_2023_def_0.csv", "2"), ("dn_RJ_2023_def_0.csv", "2"), (None, "3"), (None, "3")]


def extract(spark, keys):
    columns = "source_file string, published_at timestamp, " + ", ".join(f"{c} string" for c in rules.RAW_COLUMNS)
    return spark.createDataFrame([(name, WHEN, number, *["x"] * (len(rules.RAW_COLUMNS) - 1)) for name, number in keys], columns)


def test_only_repeated_records_are_set_apart(spark):
    once, resent = split_resent(extract(spark, KEYS))
    keys = lambda rows: sorted(((r.source_file, r.CONTADOR) for r in rows.collect()), key=str)
    assert keys(once) == sorted([KEYS[0], KEYS[3]], key=str)
    assert keys(resent) == sorted([KEYS[1], KEYS[2], KEYS[4], KEYS[5]], key=str)
    assert "hashpartitioning" not in once._jdf.queryExecution().executedPlan().toString()
