"""Column builders for raw text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# White space removed around raw values: space, tab, line feed, carriage return, form feed, vertical tab.
WHITE_SPACE = " \t\n\r\f\u000b"


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(WHITE_SPACE))


def blank_to_null(col: Column | str) -> Column:
    """Trimmed text, with empty text as null."""
    t = strip_ws(col)
    return F.when(t != "", t)


def to_int(col: Column | str) -> Column:
    """Whole number from text: optional sign and digits after trimming, else null (never an error).

    The cast skips white space itself, so the text isn't trimmed first, which costs more than the rest.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(rf"^[{WHITE_SPACE}]*[+-]?[0-9]+[{WHITE_SPACE}]*$"), c.try_cast("int"))


def fold_name(col: Column | str) -> Column:
    """Lower-case text without accents, for matching place names spelled differently."""
    c = F.col(col) if isinstance(col, str) else col
    return F.translate(
        F.lower(c),
        "áàâãäéèêëíìîïóòôõöúùûüçñ",
        "aaaaaeeeeiiiiooooouuuucn",
    )
