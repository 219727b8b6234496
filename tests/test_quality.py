"""Late-record shares checked on small hand-built extract rows with known answers."""

from __future__ import annotations

from datetime import datetime

from natalstat.plans import quality


def test_late_records_on_built_rows(spark):
    # Made-up extract rows for the test. SP 2020 has a superseded preliminary release, a
    # re-sent copy, an anniversary reached exactly, one a day short of it, a date received
    # before the birth, a birth date that lost its leading zero and two unreadable dates.
    old = datetime(2021, 3, 1)
    new = datetime(2022, 6, 1)
    rows = [
        ("dn_SP_2020_prel_1.csv", old, "1", "01012020", "01012022"),  # superseded: ignored
        ("dn_SP_2020_def_1.csv", new, "1", "15032020", "15032021"),  # exactly one year: late
        ("dn_SP_2020_def_1.csv", new, "1", "15032020", "15032021"),  # re-sent copy: once
        ("dn_SP_2020_def_1.csv", new, "2", "15032020", "14032021"),  # a day short: not late
        ("dn_SP_2020_def_1.csv", new, "3", "15032020", "01012019"),  # received before birth
        ("dn_SP_2020_def_1.csv", new, "4", "5052020", "06052022"),  # seven characters: late
        ("dn_SP_2020_def_1.csv", new, "5", "31022020", "01012021"),  # impossible date: undated
        ("dn_SP_2020_def_1.csv", new, "6", "01012020", None),  # no received date: undated
        ("dn_RJ_2021_def_1.csv", new, "1", "01012021", "02012021"),
    ]
    raw = spark.createDataFrame(rows, "source_file string, published_at timestamp, CONTADOR string, DTNASC string, DTRECEBIM string")
    got = {(r.state, r.year): (r.records, r.undated, r.late, r.late_share) for r in quality.late_records(raw).collect()}
    assert got == {("SP", 2020): (6, 2, 2, 0.5), ("RJ", 2021): (1, 0, 0, 0.0)}


def test_late_records_all_undated_has_no_share(spark):
    # Made-up rows for the test: no readable received date at all.
    rows = [("dn_AC_2015_def_1.csv", datetime(2017, 1, 1), "1", "01012015", "xx")]
    raw = spark.createDataFrame(rows, "source_file string, published_at timestamp, CONTADOR string, DTNASC string, DTRECEBIM string")
    (r,) = quality.late_records(raw).collect()
    assert (r.records, r.undated, r.late, r.late_share) == (1, 1, 0, None)
