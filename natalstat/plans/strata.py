"""Named report strata over the fact table, and which values each report leaves out."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natalstat import rules
from natalstat.functions import (
    age_band,
    apgar_band,
    education_group,
    gestation_group,
    losses_band,
    plurality_group,
    sex_group,
    weight_band,
)


@dataclass(frozen=True)
class Stratum:
    """A report factor: how to compute it and which of its values a report drops."""

    name: str
    expr: Column
    drop_values: tuple = ()
    drop_null: bool = False
    needs_occupation: bool = False

    def keep(self) -> Column:
        s = F.col("stratum")
        cond = F.lit(True)
        if self.drop_null:
            cond = cond & s.isNotNull()
        if self.drop_values:
            cond = cond & (s.isNull() | ~s.isin(*self.drop_values))
        return cond


def strata(kind: str, report: str) -> Stratum:
    """Stratum definitions keyed by factor; report is 'national', 'map' or 'dashboard'."""
    ni, ig = rules.NOT_INFORMED, rules.IGNORED
    defs = {
        "age": (age_band(), {"national": ((ni,), False), "map": ((ni,), False), "dashboard": ((), False)}),
        "losses": (losses_band(), {"national": ((ig,), False), "map": ((), False), "dashboard": ((), False)}),
        "education_group": (education_group(), {"national": ((ni,), True)}),
        "education_label": (F.col("escmae"), {"map": ((), True), "dashboard": ((), False), "trend": ((), True)}),
        "visits": (F.col("consultas"), {"national": ((), True), "map": ((), False), "dashboard": ((), False)}),
        "gestation": (gestation_group(), {"national": ((ni,), True), "map": ((ni,), True), "dashboard": ((ni,), True)}),
        "plurality": (plurality_group(), {"national": ((), True), "map": ((), True), "dashboard": ((), True)}),
        "delivery": (F.col("parto"), {"national": ((), True), "map": ((), True), "dashboard": ((), True)}),
        "sex": (sex_group(), {"national": ((ni,), False), "map": ((ni,), False), "dashboard": ((ni,), False)}),
        "apgar": (apgar_band(), {"national": ((ni,), False), "map": ((ni,), False), "dashboard": ((ni,), False)}),
        "weight": (weight_band(), {"national": ((ni,), False), "map": ((ni,), False), "dashboard": ((ni,), False)}),
        "maternal_race": (F.col("racacormae"), {"national": ((), True)}),
        "newborn_race": (F.col("race_rn"), {"national": ((ni,), False)}),
        "occupation": (F.col("major_label"), {"national": ((), True), "map": ((), True)}),
    }
    expr, rules_by_report = defs[kind]
    drop_values, drop_null = rules_by_report[report]
    return Stratum(kind, expr, drop_values, drop_null, needs_occupation=kind == "occupation")


def with_stratum(births: DataFrame, stratum: Stratum) -> DataFrame:
    """Births with the stratum column, restricted to the values the report keeps."""
    return births.withColumn("stratum", stratum.expr).where(stratum.keep())
