"""Monthly surveillance: unusual months per state and anomaly group, and early estimates of a year's final counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from natalstat import rules
from natalstat.functions import binomial_upper_tail
from natalstat.plans.context import Inputs
from natalstat.session import reliable_checkpoint

#: Months that a month is compared with, and the chance below which it raises an alert.
BASELINE_MONTHS, ALERT_BELOW = 60, 0.001
#: Months of records that are complete enough to learn delays from, and the month (of the next year) that ends a year's known records.
SETTLED_MONTHS, CUTOFF_MONTH = 24, 3


def month_number(date: str) -> Column:
    """Months since year 0, to count months between dates."""
    return F.year(date) * 12 + F.month(date) - 1


def surge_alerts(births: DataFrame, months: int = BASELINE_MONTHS, alert_below: float = ALERT_BELOW) -> DataFrame:
    """For each state, month with births and priority group: is the month's count far above that of the months before?

    The months before count births and cases over the given span, also where some of it has none. p_value is the
    exact chance of so many cases in the month if all cases of month and span were spread evenly over the births.
    Births are counted per state and month first; what follows works on that small table.
    """
    group = F.col("anomal_prioritarias")
    placed = births.where(F.col("dtnasc").isNotNull() & F.col("mun_res_uf").isNotNull())
    counts = placed.groupBy("mun_res_uf", F.trunc("dtnasc", "month").alias("month")).agg(
        F.count("*").alias("births"), *[F.count_if(group == g).alias(g) for g in rules.PRIORITY_LABELS]
    )
    before = Window.partitionBy("mun_res_uf").orderBy(month_number("month")).rangeBetween(-months, -1)
    past = lambda c: F.coalesce(F.sum(c).over(before), F.lit(0))
    each = [F.struct(F.lit(g).alias("stratum"), F.col(g).alias("cases"), past(g).alias("baseline_cases")) for g in rules.PRIORITY_LABELS]
    rows = counts.select("mun_res_uf", "month", "births", past("births").alias("baseline_births"), F.array(*each).alias("groups"))
    rows = rows.select("*", F.explode("groups").alias("group")).select("*", "group.*")
    chance = F.col("births") / (F.col("births") + F.col("baseline_births"))
    rows = rows.withColumn("p_value", binomial_upper_tail(F.col("cases"), F.col("cases") + F.col("baseline_cases"), chance))
    return rows.select(
        "mun_res_uf", "stratum", "month", "births", "cases", "baseline_births", "baseline_cases",
        F.try_divide(F.col("births") * F.col("baseline_cases"), "baseline_births").alias("expected"),
        "p_value", (F.col("p_value") < alert_below).alias("alert"),
    )


def nowcast(births: DataFrame, cutoff_month: int = CUTOFF_MONTH, settled_months: int = SETTLED_MONTHS) -> DataFrame:
    """Final births and cases of each state and year, estimated from the records received by the cutoff.

    The cutoff is the end of the given month of the following year. How many of the births of a month are known
    by then follows from the delays of births that were settled_months old or more: each known birth stands for
    as many as its month's share of early records says. Every past year is estimated as it would have been at the
    time, next to what it came to. Births without state, birth date or date of receipt, or received before their
    month of birth, are left out.
    """
    month, received = month_number("dtnasc"), month_number("dtrecebim")
    counts = births.where("mun_res_uf is not null").groupBy("mun_res_uf", "ano_nasc", month.alias("month"), (received - month).alias("delay"))
    counts = counts.agg(F.count("*").alias("births"), F.count_if(F.col("idanomal") == rules.CASE).alias("cases")).where("delay >= 0")
    counts = reliable_checkpoint(counts)  # one row per state, month and delay, however many births there are
    cutoff = (F.col("ano_nasc") + 1) * 12 + cutoff_month - 1
    known = F.col("month") + F.col("delay") <= cutoff
    sums = lambda name: [F.sum(c).alias(f"{name}_{c}") for c in ("births", "cases")]
    final = counts.groupBy("mun_res_uf", "ano_nasc").agg(*sums("final"))
    months = counts.where(known).groupBy("mun_res_uf", "ano_nasc", "month").agg(*sums("known")).withColumn("age", cutoff - F.col("month"))
    settled = counts.select("mun_res_uf", "month", "delay", "births")
    delays = final.select("mun_res_uf", "ano_nasc").join(settled, "mun_res_uf").where(known & (F.col("month") <= cutoff - settled_months))
    delays = delays.groupBy("mun_res_uf", "ano_nasc", "delay").agg(F.sum("births").alias("births"))
    early = F.sum(F.when(F.col("delay") <= F.col("age"), F.col("births")).otherwise(0)) / F.sum("births")
    keys = ["mun_res_uf", "ano_nasc", "month", "known_births", "known_cases"]
    shares = months.join(delays, ["mun_res_uf", "ano_nasc"], "left").groupBy(*keys).agg(early.alias("share"))
    estimates = []
    for c in ("births", "cases"):
        counted = F.col(f"known_{c}") > 0
        lost = F.coalesce(F.bool_or(counted & (F.coalesce("share", F.lit(0.0)) == 0)), F.lit(False))
        total = F.sum(F.when(counted, F.try_divide(f"known_{c}", "share")).otherwise(0.0))
        estimates += [F.sum(f"known_{c}").alias(f"known_{c}"), F.when(~lost, total).alias(f"estimated_{c}"), lost.alias(f"lost_{c}")]
    found = final.join(shares.groupBy("mun_res_uf", "ano_nasc").agg(*estimates), ["mun_res_uf", "ano_nasc"], "left")
    zero = lambda c: F.coalesce(c, F.lit(0).cast("long")).alias(c)
    estimate = lambda c: F.when(~F.coalesce(f"lost_{c}", F.lit(False)), F.coalesce(f"estimated_{c}", F.lit(0.0))).alias(f"estimated_{c}")
    return found.select("mun_res_uf", "ano_nasc", zero("known_births"), zero("known_cases"), estimate("births"), estimate("cases"), "final_births", "final_cases")


def run_surge_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Months in which a state records far more cases of a priority group than in the five years before."""
    return surge_alerts(Inputs.read(spark, sf_dir).births())


def run_nowcast_cases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Final births and cases of every state and year, estimated from early records."""
    return nowcast(Inputs.read(spark, sf_dir).births())
