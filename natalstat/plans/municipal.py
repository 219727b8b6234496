"""Anomalies by municipality of residence, where each place alone has too few births to tell.

Neighbourhoods pool a municipality with those around it; smoothed rates draw each one towards its state. Both
start from one small table of births and cases per municipality, which is built from the births once.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from natalstat import rules
from natalstat.operators.rates import PER
from natalstat.plans.context import Inputs
from natalstat.session import reliable_checkpoint

EARTH_KM = 6371.0
NEIGHBOURHOOD_KM = 50.0


def municipality_counts(births: DataFrame, municipalities: DataFrame) -> DataFrame:
    """The municipalities with births and cases of all years, 0 where there are none."""
    counts = births.groupBy("codmunres").agg(F.count("*").alias("births"), F.count_if(F.col("idanomal") == rules.CASE).alias("cases"))
    none = F.lit(0).cast("long")
    return municipalities.join(counts, "codmunres", "left").withColumns({c: F.coalesce(c, none) for c in ("births", "cases")})


def is_located(lat: str = "mun_res_lat", lon: str = "mun_res_lon") -> Column:
    """True where both coordinates are finite numbers."""
    finite = [F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")) for c in (lat, lon)]
    return finite[0] & finite[1]


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Length of the great circle between two points in degrees (haversine formula)."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    part = half(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half(lon_a, lon_b)
    return 2 * EARTH_KM * F.asin(F.least(F.lit(1.0), F.sqrt(part)))


def _cells(radius_km: float) -> list[Column]:
    """Cell of a point in a grid through the globe, whose edge is the straight way between points that far apart.

    Points within the radius lie in the same cell or in two that touch, at the poles and the date line too.
    """
    edge = 2 * math.sin(min(radius_km / (2 * EARTH_KM), math.pi / 2)) * (1 + 1e-9)
    lat, lon = F.radians("mun_res_lat"), F.radians("mun_res_lon")
    return [F.floor(c / edge) for c in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]


def neighbours(places: DataFrame, radius_km: float) -> DataFrame:
    """(codmunres, births, cases) of every place within the radius of each codmunres, the place itself included.

    An equality join on grid cells, one side copied to the 27 cells around it, then the exact distance.
    """
    near = places.select("births", "cases", *[F.col(c).alias(f"near_{c[-3:]}") for c in ("mun_res_lat", "mun_res_lon")], F.array(*_cells(radius_km)).alias("cell"))
    centres = places.select("codmunres", "mun_res_lat", "mun_res_lon", *[c.alias(n) for c, n in zip(_cells(radius_km), "xyz", strict=True)])
    for axis in "xyz":
        centres = centres.withColumn(axis, F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1)))
    met = centres.withColumn("cell", F.array("x", "y", "z")).join(near, "cell")
    apart = distance_km(*map(F.col, ("mun_res_lat", "mun_res_lon", "near_lat", "near_lon")))
    return met.where(apart <= radius_km).select("codmunres", "births", "cases")


def local_clusters(births: DataFrame, municipalities: DataFrame, radius_km: float = NEIGHBOURHOOD_KM) -> DataFrame:
    """For every municipality with coordinates: births and cases within the radius, and how far they exceed the rest.

    relative_risk compares the rate inside the circle with that outside. llr is the logarithm of the likelihood
    ratio of a raised rate inside, as in Kulldorff's scan statistic: the higher, the less likely is chance; 0
    where the rate isn't raised.
    """
    places = reliable_checkpoint(municipality_counts(births, municipalities.where(is_located())))
    circles = neighbours(places, radius_km).groupBy("codmunres").agg(F.count("*").alias("municipalities"), F.sum("births").alias("births"), F.sum("cases").alias("cases"))
    n, c = (places.select(F.coalesce(F.sum(x), F.lit(0))).scalar() for x in ("births", "cases"))
    inside, found = F.col("cases"), F.col("births")
    term = lambda cases, expected: F.when(cases > 0, cases * F.log(F.try_divide(cases, expected))).otherwise(0.0)
    ratio = term(inside, F.col("expected")) + term(F.col("all_cases") - inside, F.col("all_cases") - F.col("expected"))
    outside = F.try_divide(F.col("all_cases") - inside, F.col("all_births") - found)
    named = places.select("codmunres", "mun_res_nome", "mun_res_uf").join(circles, "codmunres").withColumns({"all_births": n, "all_cases": c})
    return named.withColumn("expected", F.try_divide(found * F.col("all_cases").cast("double"), F.col("all_births"))).select(
        "codmunres", "mun_res_nome", "mun_res_uf", "municipalities", "births", "cases", "expected",
        F.try_divide(F.try_divide(inside, found), outside).alias("relative_risk"),
        F.when(inside > F.col("expected"), ratio).otherwise(0.0).alias("llr"),
    )


def smoothed_rates(births: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Every municipality's rate per 100,000 births, drawn towards its state's rate where births are few.

    Empirical Bayes by the method of moments (Marshall 1991): the variance between a state's municipalities that
    chance does not explain decides how much weight each one's own rate gets. Rows for unknown municipalities,
    whose codes end in 0000, are left out.
    """
    counts = municipality_counts(births, municipalities.where(F.col("codmunres") % 10_000 != 0))
    state = Window.partitionBy("mun_res_uf")
    with_births = F.when(F.col("births") > 0, F.col("births"))
    rate = F.try_divide("cases", "births")
    spread = F.sum(F.col("births") * F.pow(F.col("rate") - F.col("mean"), 2)).over(state)
    chance = F.try_divide("mean", F.avg(with_births).over(state))
    counts = counts.withColumns({"rate": rate, "total": F.sum("births").over(state), "mean": F.try_divide(F.sum("cases").over(state), F.sum("births").over(state))})
    counts = counts.withColumn("between", F.greatest(F.try_divide(spread, "total") - chance, F.lit(0.0)))
    weight = F.when(F.col("between") > 0, F.col("between") / (F.col("between") + F.try_divide("mean", "births"))).otherwise(0.0)
    smoothed = F.col("mean") + F.when(F.col("births") > 0, weight * (F.col("rate") - F.col("mean"))).otherwise(0.0)
    rates = {"raw_rate": F.col("rate"), "state_rate": F.col("mean"), "smoothed_rate": smoothed}
    return counts.select("codmunres", "mun_res_nome", "mun_res_uf", "births", "cases", *[(r * PER).alias(name) for name, r in rates.items()])


def run_local_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Neighbourhoods of municipalities and how far their anomalies exceed the rest of the country."""
    inputs = Inputs.read(spark, sf_dir)
    return local_clusters(inputs.births(), inputs.lookups.municipalities)


def run_smoothed_municipality_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Anomaly rate of every municipality, steadied by its state's rate."""
    inputs = Inputs.read(spark, sf_dir)
    return smoothed_rates(inputs.births(), inputs.lookups.municipalities)
