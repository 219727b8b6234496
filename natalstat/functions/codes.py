"""Diagnosis-code columns: normalisation, anomaly flag, multiplicity and priority group."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from natalstat import rules


def normalise_codes(col: Column | str) -> Column:
    """ICD-10 codes as ';'-separated groups of four characters.

    Upper-case 'X' (unspecified fourth character) becomes '0' and spaces are removed first,
    so 'Q900Q210' gives 'Q900;Q210' and 'Q3600' gives 'Q360;0'. Null stays null.
    """
    c = F.col(col) if isinstance(col, str) else col
    compact = F.regexp_replace(F.translate(c, "X", "0"), " ", "")
    return F.when(c.isNotNull(), F.regexp_replace(compact, r"(.{4})(?=.)", "$1;"))


def code_pieces(codes: Column | str) -> Column:
    """Array of the ';'-separated pieces of normalised codes."""
    c = F.col(codes) if isinstance(codes, str) else codes
    return F.split(c, ";")


def piece_count(codes: Column | str) -> Column:
    return F.size(code_pieces(codes)).cast("int")


def anomaly_flag(raw_codes: Column | str) -> Column:
    """'sim' when the birth has any diagnosis code, else 'não'; the recorded flag is not used."""
    c = F.col(raw_codes) if isinstance(raw_codes, str) else raw_codes
    return F.when(c.isNull(), F.lit(rules.NON_CASE)).otherwise(F.lit(rules.CASE))


def flag_agrees(recorded: Column | str, derived: Column | str) -> Column:
    """True when the recorded flag (1 yes, 2 no) matches the derived one; false otherwise."""
    r = F.col(recorded) if isinstance(recorded, str) else recorded
    d = F.col(derived) if isinstance(derived, str) else derived
    return F.coalesce(
        ((r == "1") & (d == rules.CASE)) | ((r == "2") & (d == rules.NON_CASE)),
        F.lit(False),
    )


def multiplicity(codes: Column | str) -> Column:
    """'isolada' for one four-character code, 'múltipla' for longer text, 'sem_anomalia' for null."""
    c = F.col(codes) if isinstance(codes, str) else codes
    n = F.char_length(c)
    return (
        F.when(c.isNull(), F.lit(rules.NO_ANOMALY))
        .when(n == 4, F.lit(rules.ISOLATED))
        .when(n >= 5, F.lit(rules.MULTIPLE))
    )


def priority_group(codes: Column | str, groups=rules.PRIORITY_GROUPS) -> Column:
    """First group with a piece exactly equal to one of its codes, else 'outras_anomalias'.

    A row with a higher-order function is evaluated in many small methods. Without one, Spark makes a single
    method of all columns of the fact table, which is too long for the JVM to compile.
    """
    c = F.col(codes) if isinstance(codes, str) else codes
    pieces = code_pieces(c)
    expr = None
    for name, group_codes in groups:
        hit = F.exists(pieces, lambda piece: piece.isin(*group_codes))
        expr = F.when(hit, F.lit(name)) if expr is None else expr.when(hit, F.lit(name))
    return F.when(c.isNotNull(), expr.otherwise(F.lit(rules.OTHER_ANOMALIES)))
