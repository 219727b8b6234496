"""Sequential trend statistics over the yearly anomaly-rate series of the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from natalstat import rules
from natalstat.operators.rates import incidence, rate_table
from natalstat.operators.trends import TREND_COLUMNS, sequential_mann_kendall
from natalstat.plans.context import Inputs
from natalstat.plans.reports import priority_counts, stratum_rates
from natalstat.plans.strata import strata


def state_series(births: DataFrame) -> DataFrame:
    """Yearly rate of each state of residence, as series keyed by stratum."""
    kept = births.where(F.col("mun_res_uf").isNotNull())
    return rate_table(kept, ["ano_nasc", F.col("mun_res_uf").alias("stratum")])


def priority_series(births: DataFrame) -> DataFrame:
    """National yearly rate of each priority group, every group present in every year.

    The year × group grid is the distinct years with the eight labels exploded onto them;
    group counts are joined to it, so missing groups count 0 cases.
    """
    counts = priority_counts(births).where(F.col("ano_nasc").isNotNull())
    years = counts.groupBy("ano_nasc").agg(
        F.sum(F.when(F.col("idanomal") == rules.NON_CASE, F.col("n")).otherwise(F.lit(0))).cast("long").alias("unaffected")
    )
    grid = years.select("ano_nasc", "unaffected", F.explode(F.array(*[F.lit(x) for x in rules.PRIORITY_LABELS])).alias("stratum"))
    cases = counts.where(F.col("anomal_prioritarias").isin(*rules.PRIORITY_LABELS)).groupBy(
        "ano_nasc", F.col("anomal_prioritarias").alias("stratum")
    ).agg(F.sum("n").cast("long").alias("cases"))
    out = grid.join(cases, ["ano_nasc", "stratum"], "left").withColumn("cases", F.coalesce("cases", F.lit(0)).cast("long"))
    return out.withColumn("incidencia", incidence("cases", "unaffected", absent="zero"))


def education_series(births: DataFrame) -> DataFrame:
    kept = births.where(F.col("escmae").isNotNull() & F.col("ano_nasc").isNotNull())
    return rate_table(kept, ["ano_nasc", F.col("escmae").alias("stratum")])


def trend(series: DataFrame) -> DataFrame:
    return sequential_mann_kendall(series, "stratum", "ano_nasc", "incidencia").select(*TREND_COLUMNS)


def run_sequential_mann_kendall(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forward and backward sequential trend statistics of every state's yearly anomaly rate."""
    return trend(state_series(Inputs.read(spark, sf_dir).births()))


def run_trend_priority_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sequential trend statistics of the national rate of each priority group."""
    return trend(priority_series(Inputs.read(spark, sf_dir).births()))


def run_trend_maternal_age(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sequential trend statistics of the anomaly rate per maternal age band."""
    return trend(stratum_rates(Inputs.read(spark, sf_dir).births(), strata("age", "national")))


def run_trend_education(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sequential trend statistics of the anomaly rate per schooling label."""
    return trend(education_series(Inputs.read(spark, sf_dir).births()))


def run_trend_prenatal_visits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sequential trend statistics of the anomaly rate by number of prenatal visits."""
    return trend(stratum_rates(Inputs.read(spark, sf_dir).births(), strata("visits", "national")))
