"""State rates compared as if all states had the same mothers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from natalstat import rules
from natalstat.functions import age_band, education_group, plurality_group
from natalstat.operators.rates import PER
from natalstat.plans.context import Inputs
from natalstat.session import reliable_checkpoint


def _limit(count: Column, z: float) -> Column:
    """Byar's approximation to the limit of a Poisson mean, z standard deviations from the count."""
    return count * F.pow(1 - 1 / (9 * count) + z / (3 * F.sqrt(count)), 3)


def adjusted_state_rates(births: DataFrame) -> DataFrame:
    """Each state's cases in a year against those expected from its mothers' age, schooling and multiple pregnancies.

    expected gives every birth the year's national share of cases in its stratum (indirect standardisation). ratio
    compares the cases with that, between lower and upper in 95 of 100 cases; adjusted_rate is the ratio times the
    national rate per 100,000.
    """
    placed = births.where(F.col("ano_nasc").isNotNull() & F.col("mun_res_uf").isNotNull())
    strata = {"age": age_band(), "education": education_group(), "plurality": plurality_group()}
    counts = placed.groupBy("ano_nasc", "mun_res_uf", *[expr.alias(name) for name, expr in strata.items()])
    counts = reliable_checkpoint(counts.agg(F.count("*").alias("births"), F.count_if(F.col("idanomal") == rules.CASE).alias("cases")))
    share = lambda *keys: F.sum("cases").over(Window.partitionBy(*keys)) / F.sum("births").over(Window.partitionBy(*keys))
    counts = counts.withColumns({"expected": F.col("births") * share("ano_nasc", *strata), "national": share("ano_nasc")})
    states = counts.groupBy("ano_nasc", "mun_res_uf").agg(*[F.sum(c).alias(c) for c in ("births", "cases", "expected")], F.first("national").alias("national"))
    cases = F.col("cases").cast("double")
    to_expected = lambda value: F.try_divide(value, "expected")
    lower = F.when(cases > 0, _limit(F.greatest(cases, F.lit(1.0)), -1.96)).otherwise(0.0)
    return states.select(
        "ano_nasc", "mun_res_uf", "births", "cases", "expected", to_expected(cases).alias("ratio"),
        to_expected(lower).alias("lower"), to_expected(_limit(cases + 1, 1.96)).alias("upper"),
        (to_expected(cases) * F.col("national") * PER).alias("adjusted_rate"),
    )


def run_adjusted_state_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Yearly anomaly rates of the states, adjusted for differences between their mothers."""
    return adjusted_state_rates(Inputs.read(spark, sf_dir).births())
