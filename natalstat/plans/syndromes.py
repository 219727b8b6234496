"""Diagnosis codes that occur together, as leads to syndromes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from natalstat.functions.codes import code_pieces
from natalstat.plans.context import Inputs
from natalstat.session import reliable_checkpoint


def code_pairs(births: DataFrame) -> DataFrame:
    """Pairs of diagnosis codes found in one birth, against what chance would give among births with several codes.

    A birth's codes are its different pieces of four characters; their order doesn't matter. Each birth adds to
    the total, to its codes and to its pairs in one aggregation. lift is the number of births with both codes over
    the number expected if the codes were independent.
    """
    codes = F.array_sort(F.array_distinct(F.filter(code_pieces("codanomal"), lambda c: F.char_length(c) == 4)))
    none = F.lit(None).cast("string")
    entry = lambda a, b: F.struct(a.alias("code_a"), b.alias("code_b"))
    singles = F.transform("codes", lambda a: entry(a, none))
    pairs = F.flatten(F.transform("codes", lambda a: F.transform(F.filter("codes", lambda b: b > a), lambda b: entry(a, b))))
    several = births.select(codes.alias("codes")).where(F.size("codes") > 1)
    counted = several.select(F.explode(F.concat(F.array(entry(none, none)), singles, pairs)).alias("entry"))
    counts = reliable_checkpoint(counted.groupBy("entry.code_a", "entry.code_b").count())  # grows with the codes in use, not with the births
    total = counts.where("code_a is null").select("count").scalar()
    single = counts.where("code_a is not null and code_b is null")
    of = lambda side: single.select(F.col("code_a").alias(f"code_{side}"), F.col("count").alias(f"births_{side}"))
    found = counts.where("code_b is not null").withColumnRenamed("count", "births_both").withColumn("total", total)
    found = found.join(of("a"), "code_a").join(of("b"), "code_b")
    found = found.withColumn("expected", F.col("births_a") * F.col("births_b").cast("double") / F.col("total"))
    columns = ["code_a", "code_b", "total", "births_a", "births_b", "births_both", "expected"]
    return found.select(*columns, (F.col("births_both") / F.col("expected")).alias("lift"))


def run_anomaly_code_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pairs of diagnosis codes that occur together in one birth, with how much oftener than chance."""
    return code_pairs(Inputs.read(spark, sf_dir).births())
