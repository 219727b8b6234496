"""Municipalities whose coordinates lie outside the shape of their state."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from natalstat.functions.shapes import edges
from natalstat.functions.text import fold_name
from natalstat.plans.context import Inputs
from natalstat.plans.municipal import is_located, municipality_counts

#: Height in degrees of the strips by which points and edges meet.
STRIP = 0.25


def shape_edges(states: DataFrame) -> DataFrame:
    """(name_state, x1, y1, x2, y2): every edge of every state's shape."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, geom in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                found = edges(geom)
                yield pa.record_batch([pa.array([name.as_py()] * len(found), pa.string()), *map(pa.array, np.ascontiguousarray(found.T))], ["name_state", "x1", "y1", "x2", "y2"])

    rows = states.where(F.col("geom").isNotNull()).select("name_state", "geom")
    return rows.mapInArrow(read, "name_state string, x1 double, y1 double, x2 double, y2 double")


def holding_states(places: DataFrame, states: DataFrame) -> DataFrame:
    """(codmunres, name_state) for every state whose shape holds the municipality's point.

    A point is inside if a line to the east crosses the rings an odd number of times. Points and edges are joined
    on strips of latitude, so a point meets only edges near its own height.
    """
    strip = lambda y: F.floor(F.col(y) / STRIP)
    lines = shape_edges(states).where("y1 != y2")
    lines = lines.withColumn("strip", F.explode(F.sequence(F.least(strip("y1"), strip("y2")), F.greatest(strip("y1"), strip("y2")))))
    points = places.select("codmunres", F.col("mun_res_lon").alias("x"), F.col("mun_res_lat").alias("y"), strip("mun_res_lat").alias("strip"))
    crossed = ((F.col("y1") > F.col("y")) != (F.col("y2") > F.col("y"))) & (
        F.col("x") < F.col("x1") + (F.col("y") - F.col("y1")) / (F.col("y2") - F.col("y1")) * (F.col("x2") - F.col("x1"))
    )
    return points.join(lines, "strip").where(crossed).groupBy("codmunres", "name_state").count().where("count % 2 = 1").drop("count")


def outside_state(births: DataFrame, municipalities: DataFrame, states: DataFrame) -> DataFrame:
    """Municipalities whose point lies outside their own state's shape, the states that hold it, and the births affected.

    The own state is the one of the same name, case and accents aside; municipalities without one are left out.
    """
    places = municipalities.where(is_located())
    own = places.join(states.select("name_state"), fold_name("mun_res_uf") == fold_name("name_state")).select("codmunres", "name_state")
    holding = holding_states(places, states)
    wrong = own.join(holding, ["codmunres", "name_state"], "left_anti").select("codmunres").distinct()
    found = holding.groupBy("codmunres").agg(F.array_sort(F.collect_list("name_state")).alias("found_in"))
    rows = municipality_counts(births, places.join(wrong, "codmunres", "left_semi")).join(found, "codmunres", "left")
    none = F.array().cast("array<string>")
    return rows.select("codmunres", "mun_res_nome", "mun_res_uf", F.coalesce("found_in", none).alias("found_in"), "births")


def run_municipalities_outside_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Municipalities placed outside their state's shape, with the births affected."""
    inputs = Inputs.read(spark, sf_dir)
    return outside_state(inputs.births(), inputs.lookups.municipalities, inputs.lookups.states)
