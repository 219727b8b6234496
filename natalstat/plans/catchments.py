"""Municipalities grouped by where their mothers go to give birth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from natalstat import rules
from natalstat.operators.rates import PER
from natalstat.plans.context import Inputs
from natalstat.session import reliable_checkpoint


def lowest_in_loop(links: DataFrame) -> DataFrame:
    """For links (node, target), one for each node: the lowest node of the loop in which following them ends.

    Each pass doubles the number of steps taken from every node, so the longest way needs few passes. After as many
    steps as there are nodes the way is in its loop, and the lowest node of as many further steps is the loop's.
    """
    nodes, steps = links.count(), 1
    ways = reliable_checkpoint(links.select("node", F.col("target").alias("after"), F.col("node").alias("lowest")))
    ahead = lambda: ways.select(F.col("node").alias("after"), F.col("after").alias("then"), F.col("lowest").alias("further"))
    while steps < nodes:
        ways = reliable_checkpoint(ways.join(ahead(), "after").select("node", F.col("then").alias("after"), F.least("lowest", "further").alias("lowest")))
        steps *= 2
    return ways.join(ahead(), "after").select("node", F.col("further").alias("lowest"))


def birth_catchments(births: DataFrame) -> DataFrame:
    """Every municipality with the one where most of its mothers give birth, and the catchment that these links form.

    Following destinations ends in a loop of one or more municipalities, whose lowest code names the catchment. Of
    destinations with equally many births the lowest code counts. Births with an unknown municipality of residence
    or birth are left out.
    """
    known = [F.col(c).isNotNull() & (F.col(c) % 10_000 != 0) for c in ("codmunres", "codmunnasc")]
    flows = births.where(known[0] & known[1]).groupBy("codmunres", "codmunnasc")
    flows = reliable_checkpoint(flows.agg(F.count("*").alias("births"), F.count_if(F.col("idanomal") == rules.CASE).alias("cases")))
    most = F.min_by("codmunnasc", F.struct(-F.col("births"), F.col("codmunnasc"))).alias("destination")
    home = flows.groupBy("codmunres").agg(F.sum("births").alias("births"), F.sum("cases").alias("cases"), most)
    every = flows.select(F.explode(F.array("codmunres", "codmunnasc")).alias("codmunres")).distinct().join(home, "codmunres", "left")
    none = F.lit(0).cast("long")
    every = reliable_checkpoint(every.select("codmunres", *[F.coalesce(c, none).alias(c) for c in ("births", "cases")], F.coalesce("destination", "codmunres").alias("destination")))
    loops = lowest_in_loop(every.select(F.col("codmunres").alias("node"), F.col("destination").alias("target")))
    named = reliable_checkpoint(every.join(loops.select(F.col("node").alias("codmunres"), F.col("lowest").alias("catchment")), "codmunres"))
    sums = named.groupBy("catchment").agg(F.sum("births").alias("catchment_births"), F.sum("cases").alias("catchment_cases"))
    columns = ["codmunres", "births", "cases", "destination", "catchment", "catchment_births", "catchment_cases"]
    return named.join(sums, "catchment").select(*columns, (F.try_divide("catchment_cases", "catchment_births") * PER).alias("incidencia"))


def run_birth_catchments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Municipalities grouped by where their mothers give birth, with each group's anomaly rate."""
    return birth_catchments(Inputs.read(spark, sf_dir).births())
