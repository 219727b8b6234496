"""Report strata: numeric bands, label regroups, display ranks, rate classes and binary flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from natalstat import rules


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def band(col: Column | str, bands, null_label: str | None) -> Column:
    """Band a number into [lo, hi) strata given as (exclusive upper bound or None, label)."""
    c = _c(col)
    expr = F.when(c.isNull(), F.lit(null_label))
    for upper, label in bands:
        expr = expr.when(c < upper, F.lit(label)) if upper is not None else expr.otherwise(F.lit(label))
    return expr


def age_band(col: Column | str = "idademae") -> Column:
    return band(col, rules.AGE_BANDS, rules.NOT_INFORMED)


def losses_band(col: Column | str = "qtdfilmort") -> Column:
    """Previous fetal losses: 0 'Nenhum', 1 '1', 2 or more '≥2', null 'Ignorado'."""
    c = _c(col)
    return F.when(c.isNull(), F.lit(rules.IGNORED)).when(c < 0, F.lit(None)).otherwise(
        band(c, rules.LOSSES_BANDS, None)
    )


def apgar_band(col: Column | str = "apgar5") -> Column:
    return band(col, rules.APGAR_BANDS, rules.NOT_INFORMED)


def weight_band(col: Column | str = "peso") -> Column:
    return band(col, rules.WEIGHT_BANDS, rules.NOT_INFORMED)


def regroup(col: Column | str, groups: dict, null_label: str | None = None, other_label: str | None = None) -> Column:
    """Merge labels into groups; null gets null_label and unlisted values other_label."""
    c = _c(col)
    expr = F.when(c.isNull(), F.lit(null_label))
    for target, sources in groups.items():
        expr = expr.when(c.isin(*sources), F.lit(target))
    return expr.otherwise(F.lit(other_label))


def education_group(col: Column | str = "escmae") -> Column:
    return regroup(col, rules.EDUCATION_GROUPS, rules.NOT_INFORMED)


def gestation_group(col: Column | str = "gestacao") -> Column:
    """Under 32 weeks becomes 'Menor que 37 semanas'; 32 to 36 weeks falls in no group."""
    return regroup(col, rules.GESTATION_GROUPS, rules.NOT_INFORMED)


def plurality_group(col: Column | str = "gravidez") -> Column:
    return regroup(col, rules.PLURALITY_GROUPS)


def sex_group(col: Column | str = "sexo") -> Column:
    return regroup(col, rules.SEX_GROUPS, rules.NOT_INFORMED, rules.NOT_INFORMED)


def display_rank(col: Column | str, order: list[str]) -> Column:
    """1-based position in the display order; 0 for unlisted values and null."""
    c = _c(col)
    return F.coalesce(F.array_position(F.array(*[F.lit(x) for x in order]), c), F.lit(0)).cast("int")


def classify(col: Column | str, scale, zero_label: str | None = None) -> Column:
    """Class a rate on a scale of (cuts, labels) with intervals (lo, hi].

    Values of 0 or below, and null, get zero_label (null unless given).
    """
    cuts, labels = scale
    if len(labels) != len(cuts) + 1:
        raise ValueError(f"a scale with {len(cuts)} cuts needs {len(cuts) + 1} labels, got {len(labels)}")
    c = _c(col)
    expr = F.when(c.isNull() | (c <= 0), F.lit(zero_label))
    for cut, label in zip(cuts, labels[:-1]):
        expr = expr.when(c <= cut, F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def label_flag(col: Column | str, risk: list[str], reference: list[str]) -> Column:
    c = _c(col)
    return F.when(c.isin(*risk), F.lit(1)).when(c.isin(*reference), F.lit(0)).cast("int")


def threshold_flag(col: Column | str, risk_if) -> Column:
    c = _c(col)
    return F.when(c.isNull(), F.lit(None)).when(risk_if(c), F.lit(1)).otherwise(F.lit(0)).cast("int")


def binary_flags() -> dict[str, Column]:
    """The outcome and ten risk-factor flags as 1, 0 or null, keyed by output column name."""
    out = {}
    for name in rules.FLAG_ORDER:
        if name in rules.FLAG_LABEL_RULES:
            risk, ref = rules.FLAG_LABEL_RULES[name]
            out[f"{name}_binario"] = label_flag(name, risk, ref)
    out["idademae_binario"] = threshold_flag("idademae", lambda c: (c < 18) | (c >= 35))
    out["qtdfilmort_binario"] = threshold_flag("qtdfilmort", lambda c: c >= 1)
    out["apgar5_binario"] = threshold_flag("apgar5", lambda c: c < 7)
    out["peso_binario"] = threshold_flag("peso", lambda c: c < 2500)
    return {f"{name}_binario": out[f"{name}_binario"] for name in rules.FLAG_ORDER}


FLAG_COLUMNS = [f"{name}_binario" for name in rules.FLAG_ORDER]
