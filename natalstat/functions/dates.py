"""Parsing and repair of registry dates published as ddMMyyyy text."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from natalstat.functions.text import WHITE_SPACE


# Day, month and year of ddMMyyyy text that may lack a leading zero; other text, and the year 0, matches without them.
REGISTRY_DATE = rf"(?s)^(?:[{WHITE_SPACE}]*([0-9]{{1,2}})([0-9]{{2}})(%s[0-9]{{4}})[{WHITE_SPACE}]*|.*)\z"
YEAR_0 = "0000"


def _date(col: Column | str, *repairs: tuple[str, str]) -> Column:
    """Date from up to eight digits ddMMyyyy, the start of its year replaced as told; null when it does not exist.

    The year 0 does not exist unless it is repaired. The text stands in the expression once: Spark copies the
    expression to every place that uses the date, and the JVM only interprets the methods that grow too long by it.
    """
    c = F.col(col) if isinstance(col, str) else col
    repaired = any(re.match(start, YEAR_0) for start, _ in repairs)
    text = F.regexp_replace(c, REGISTRY_DATE % ("" if repaired else f"(?!{YEAR_0})"), "$3-$2-$1")
    for start, full in repairs:
        text = F.regexp_replace(text, f"^{start}", full)
    return text.try_cast("date")


def parse_registry_date(col: Column | str) -> Column:
    """Date from ddMMyyyy text, a lost leading zero restored; anything else gives null."""
    return _date(col)


def repair_mother_birth_date(col: Column | str) -> Column:
    """Mother's birth date with a truncated year restored.

    Years 0-9 gain 2000, 10-99 gain 1900 and 100-999 gain 1000; four-digit years stay.
    Repairing an already repaired date changes nothing.
    """
    return _date(col, ("000", "200"), ("00", "19"), ("0", "1"))


def repair_menstrual_date(col: Column | str) -> Column:
    """Last menstrual period with a two-digit year (10-99) moved into the 2000s; other years stay."""
    return _date(col, ("00(?=[1-9])", "20"))


def whole_years_between(start: Column | str, end: Column | str) -> Column:
    """Whole years from start to end; a year counts once its anniversary is reached.

    Negative when start is later than end, from -1 for a day up to a year. Both dates become
    yyyyMMdd numbers; their difference divided by 10000 and rounded down is the count, since the month-and-day part of the difference stays within (-10000, 10000).
    Each date appears twice in the expression, which keeps it small when the dates are
    themselves long parsing expressions inlined by the optimizer.
    """
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    diff = F.date_format(e, "yyyyMMdd").cast("int") - F.date_format(s, "yyyyMMdd").cast("int")
    return F.floor(diff / 10000).cast("int")
