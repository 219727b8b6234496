"""The yearly publication: the births and every table made from them, put in place together.

Each publication has a folder of its own, named by its version. It counts only once its version is listed, in one
last small write, so a job that stops before leaves the last publication as it was. The births are built once;
the dashboard tables, map layers and rate series read the stored copy.
"""

from __future__ import annotations

import time
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from natalstat.operators.lookup import attach_occupation_hierarchy
from natalstat.operators.rates import factor_counts, incidence
from natalstat.plans import reports
from natalstat.plans.context import Inputs
from natalstat.plans.dashboard import export_tables
from natalstat.plans.storage import read_snapshot, write_snapshot
from natalstat.plans.strata import Stratum, strata
from natalstat.session import stored

VERSION = "version long"
KEY = ["report", "ano_nasc", "mun_res_uf", "stratum"]
FIGURES = ["cases", "non_cases", "incidencia"]
FARM_SERIES = "rate_by_farm_subgroup"

# National rate series by factor: series name -> stratum kind.
SERIES = {
    "rate_by_maternal_age": "age",
    "rate_by_occupation": "occupation",
    "rate_by_education": "education_group",
    "rate_by_fetal_losses": "losses",
    "rate_by_prenatal_visits": "visits",
    "rate_by_gestation": "gestation",
    "rate_by_plurality": "plurality",
    "rate_by_delivery": "delivery",
    "rate_by_sex": "sex",
    "rate_by_apgar": "apgar",
    "rate_by_birth_weight": "weight",
    "rate_by_maternal_race": "maternal_race",
    "rate_by_newborn_race": "newborn_race",
}


def factor_series(births: DataFrame) -> DataFrame:
    """(series, ano_nasc, stratum, cases, non_cases, incidencia) of all series by factor, from one pass over the births."""
    kinds = {name: strata(kind, "national") for name, kind in SERIES.items()}
    kinds[FARM_SERIES] = Stratum("farm", F.when(F.col("major_group") == "6", F.col("subgroup_label")), drop_null=True)
    counts = stored(factor_counts(births, {name: stratum.expr for name, stratum in kinds.items()}), "rate-counts")
    kept = reduce(lambda a, b: a | b, [(F.col("factor") == name) & stratum.keep() for name, stratum in kinds.items()])
    sums = [F.sum(c).cast("long").alias(c) for c in ("cases", "non_cases")]
    rates = counts.where(kept).groupBy(F.col("factor").alias("series"), "ano_nasc", "stratum").agg(*sums)
    rate = F.when(F.col("series") == FARM_SERIES, incidence(*FIGURES[:2], absent="zero")).otherwise(incidence(*FIGURES[:2]))
    return rates.withColumn("incidencia", rate)


def publish(inputs: Inputs, folder: str) -> DataFrame:
    """Build and write every output, then list them as the current publication; returns its dashboard tables."""
    spark, version = inputs.spark, time.time_ns()
    target = f"{folder}/{version}"
    facts = inputs.births(with_entry=True)
    write_snapshot(facts, f"{target}/births")
    births = read_snapshot(spark, f"{target}/births", facts.schema)
    with_occupation = attach_occupation_hierarchy(births, inputs.lookups)
    dashboard = export_tables(births, f"{target}/dashboard")
    reports.export_maps(with_occupation, inputs, f"{target}/maps")
    factor_series(with_occupation).write.partitionBy("series").parquet(f"{target}/rates")
    places = {
        "rate_by_state_region": reports.state_rates(births, inputs),
        "rate_by_region": reports.region_rates(births, inputs),
        "rate_by_priority_group": reports.rate_by_priority_group(births),
    }
    for name, rates in places.items():  # these have columns of their own
        rates.write.parquet(f"{target}/{name}")
    spark.createDataFrame([(version,)], VERSION).coalesce(1).write.mode("append").parquet(f"{folder}/published")
    return dashboard


def current_publication(spark: SparkSession, folder: str) -> str | None:
    """The folder of the newest listed publication; none if the folder has had none."""
    try:
        listed = spark.read.schema(VERSION).parquet(f"{folder}/published")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    version = listed.agg(F.max("version")).first()[0]
    return version and f"{folder}/{version}"


def changed_figures(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows of the dashboard whose counts differ between two publications, or that only one of them has."""
    rows = before.withColumn("_new", F.lit(False)).unionByName(after.withColumn("_new", F.lit(True)))
    side = lambda new: F.max(F.when(F.col("_new") == new, F.struct(*FIGURES)))
    both = rows.groupBy(*KEY).agg(side(False).alias("_before"), side(True).alias("_after"))
    same = lambda c: F.col(f"_before.{c}").eqNullSafe(F.col(f"_after.{c}"))
    one = F.col("_before").isNull() | F.col("_after").isNull()
    figures = [F.col(f"_{when}.{c}").alias(f"{c}_{when}") for c in FIGURES for when in ("before", "after")]
    return both.where(one | ~same("cases") | ~same("non_cases")).select(*KEY, *figures)


def publish_release(inputs: Inputs, folder: str) -> DataFrame:
    """Publish anew from the current releases and return the dashboard figures that changed since the last publication."""
    last = current_publication(inputs.spark, folder)
    after = publish(inputs, folder)
    before = inputs.spark.read.schema(after.schema).parquet(f"{last}/dashboard") if last else after.limit(0)
    return changed_figures(before, after)
